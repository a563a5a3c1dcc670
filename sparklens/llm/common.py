"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.session import ensure_checkpoint_dir, scratch_path

# Text handled at once inside a task; longer single texts are handled alone.
SLICE_CHARS = 4_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, a null one counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can reach, whichever
    executors are lost meanwhile.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def join_repeated(rows: DataFrame, repeated: DataFrame, keys: Sequence[str], task_rows: int = 50_000) -> DataFrame:
    """``rows`` joined with ``repeated``, which has one row for each key and its number of rows (``n``).

    The rows of a key with more than ``task_rows``, or more than a ten-thousandth
    of all, are split over several tasks.
    """
    share = max((repeated.agg(F.sum("n")).first()[0] or 0) / 10_000, task_rows)
    # At most ten thousand keys.
    common = F.broadcast(repeated.filter(F.col("n") > share).select(*keys, F.ceil(F.col("n") / share).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = F.pmod(F.xxhash64(*rows.columns), parts).cast("int").alias("_part")
    each = F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part")
    left = rows.join(common, list(keys), "left").select(*rows.columns, dealt)
    right = repeated.join(common, list(keys), "left").select(*repeated.drop("n").columns, each)
    return left.join(right, [*keys, "_part"]).drop("_part")


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into runs of rows of at most ``most`` text bytes, with their texts."""
    for batch in batches:
        sizes = batch.column(text)
        lengths = [0 if n is None else n for n in pc.binary_length(sizes).to_pylist()]
        first, held = 0, 0
        for row, n in enumerate(lengths):
            if held and held + n > most:
                part = batch.slice(first, row - first)
                yield part, part.column(text).to_pylist()
                first, held = row, 0
            held += n
        if first < batch.num_rows:
            part = batch.slice(first)
            yield part, part.column(text).to_pylist()
