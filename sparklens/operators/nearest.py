"""The nearest earlier places of each place, on a sphere.

Space is cut into cubes of many sizes, each twice as wide as the one before.  A
row is searched from the smallest of its cubes that already holds enough earlier
places: these bound how far the search must look, whether the row lies in a town
or in a desert.  Only places early enough for some row searching a cube are
offered there.  Cubes have no seam at the date line and do not shrink towards the poles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklens.operators.skew import dimension_join
from sparklens.session import ensure_checkpoint_dir

EARTH_RADIUS_M = 6_371_000
# Edge of the smallest cubes; the largest of the sizes holds the whole earth.
SMALLEST_M = 50.0
SIZES = 19
# Bits for a cube's place along one axis.
AXIS_BITS = 19
AXES = ("_x", "_y", "_z")


def _in_space(latitude: str, longitude: str) -> list[Column]:
    """Coordinates along three straight axes in metres, none below zero."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [((axis + 1) * EARTH_RADIUS_M).alias(name) for name, axis in zip(AXES, axes)]


def _cube(size: Column, places: list[Column]) -> Column:
    """One number for a size and a place along each axis."""
    number = size.cast("long")
    for place in places:
        number = F.shiftleft(number, AXIS_BITS).bitwiseOR(place.cast("long"))
    return number


def _edge(size: Column) -> Column:
    return F.lit(SMALLEST_M) * F.pow(F.lit(2.0), size)


def _reach(size: Column) -> Column:
    """How far to search: the diagonal of the cube that holds enough places, and a metre for rounding."""
    return _edge(size) * 3**0.5 + 1


def _nearest_at_once(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Only the ``k`` nearest of each row's places that come in one batch."""
    nearest = [("_key", "ascending"), ("metres", "ascending"), ("_time1", "descending"), ("_key1", "ascending")]
    for batch in batches:
        batch = batch.sort_by(nearest)
        row = batch["_key"].dictionary_encode().indices.to_numpy()
        yield batch.filter(pa.array(np.arange(len(row)) - np.searchsorted(row, row) < k))


def nearest_earlier(
    rows: DataFrame, known: DataFrame, k: int, key: str, time: str, value: str, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """For each of ``rows``, its ``k`` nearest places of ``known`` with a smaller ``time``, however far away.

    Both tables have the columns named; ``key`` identifies a row.  Distances are
    compared in whole metres; of equally near places the later comes first, then
    the one with the smaller key.  Rows and places without a time or a position
    take no part.  Columns: key, place (its rank, from 1), metres, value.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    columns = [F.col(key).alias("_key"), F.col(time).alias("_time"), *_in_space(latitude, longitude)]
    asking = rows.select(*columns).dropna()
    places = known.select(*columns, F.col(value).alias("_value")).dropna(subset=asking.columns)
    every_size = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("_size")
    own_cube = _cube(F.col("_size"), [F.floor(F.col(a) / _edge(F.col("_size"))) for a in AXES]).alias("_cube")

    # From when on a cube holds k places: no task passes on more than k rows of a cube.
    in_order = Window.partitionBy("_cube").orderBy("_time")
    filled = places.select("_time", *AXES, every_size).select("_time", own_cube)
    filled = filled.withColumn("_n", F.row_number().over(in_order)).filter(F.col("_n") == k).select("_cube", F.col("_time").alias("_filled"))
    tried = dimension_join(asking.select("*", every_size).select("*", own_cube), filled, "_cube")
    enough = F.min(F.when(F.col("_filled") < F.col("_time"), F.col("_size")))
    ensure_checkpoint_dir(rows.sparkSession)
    sized = tried.groupBy(*asking.columns).agg(F.coalesce(enough, F.lit(SIZES - 1)).alias("_size")).checkpoint()

    # Each row searches the two nearest cubes along each axis; places along an axis count from 1.
    first = [F.floor(F.col(a) / (_reach(F.col("_size")) * 2) + 0.5) for a in AXES]
    around = F.array(*[_cube(F.col("_size"), [f + s for f, s in zip(first, step)]) for step in product((0, 1), repeat=3)])
    searching = sized.select(*asking.columns, _reach(F.col("_size")).alias("_reach"), F.explode(around).alias("_cube"))
    wanted = searching.groupBy("_cube").agg(F.max("_time").alias("_until"))
    at = _cube(F.col("_size"), [F.floor(F.col(a) / (_reach(F.col("_size")) * 2)) + 1 for a in AXES]).alias("_cube")
    offered = dimension_join(places.select("*", every_size).select("*", at), wanted, "_cube", "inner").filter("_time < _until")
    offered = offered.select("_cube", *[F.col(c).alias(f"{c}1") for c in places.columns])

    straight = F.sqrt(sum((F.col(a) - F.col(f"{a}1")) ** 2 for a in AXES))
    found = searching.join(offered, "_cube").filter((F.col("_time1") < F.col("_time")) & (straight <= F.col("_reach")))
    # From the straight line through the earth to the way along its surface.
    along = F.asin(F.least(straight / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (2 * EARTH_RADIUS_M)
    found = found.select("_key", "_time1", "_key1", "_value1", F.round(along).cast("long").alias("metres"))

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _nearest_at_once(batches, k)

    # A row's places in a cube come one after the other: most leave here, before anything is sorted.
    found = found.mapInArrow(thin_out, found.schema)
    nearest = Window.partitionBy("_key").orderBy("metres", F.desc("_time1"), "_key1")
    ranked = found.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k)
    return ranked.select(F.col("_key").alias(key), "place", "metres", F.col("_value1").alias(value))
