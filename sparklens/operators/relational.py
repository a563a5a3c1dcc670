"""Relational building blocks: projections, filters, joins, lookups and set operations.

Joins against a dimension table broadcast the dimension only after its row
count has been checked against a bound; above the bound they shuffle, and
keys holding a large share of the fact rows are salted (see ``skew``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklens.operators.sizing import BROADCAST_BYTES, maybe_broadcast, row_count_at_most
from sparklens.operators.skew import dimension_join


def project_columns(
    df: DataFrame, cols: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``cols`` and apply ``renames``."""
    out = df.select(*cols)
    return out.withColumnsRenamed(dict(renames)) if renames else out


def derive_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns from expressions."""
    return df.withColumns(exprs)


def map_values(df: DataFrame, key: str, expr: Column, out: str) -> DataFrame:
    """Keep the key, replace the value: (key, expr)."""
    return df.select(key, expr.alias(out))


def sql_over_views(spark, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Inclusive range; nulls drop out."""
    return df.filter(F.col(column).between(lo, hi))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Case-sensitive substring test; nulls drop out."""
    return df.filter(F.col(column).contains(text))


def filter_in(df: DataFrame, column: str, values: Iterable, max_inline: int = 10_000) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; an empty list gives no rows.

    Short lists become an IN predicate that reaches the scan; long lists become a
    broadcast semi-join (the list already sits on the driver, so its size is known).
    """
    vals = list(dict.fromkeys(values))
    if not vals:
        return df.filter(F.lit(False))
    if len(vals) <= max_inline:
        return df.filter(F.col(column).isin(vals))
    keys = df.sparkSession.createDataFrame([(v,) for v in vals], [column])
    return df.join(F.broadcast(keys), column, "left_semi")


def one_per_key(dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key; of rows that differ, the one with the highest values, nulls lowest."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in dim.columns if c not in keys]
    if not others:
        return dim.distinct()
    best = dim.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}") for c in dim.columns])


def lookup_with_default(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    default: str | None,
    out: str | None = None,
    max_broadcast_bytes: int = BROADCAST_BYTES,
    small_left: bool = False,
) -> DataFrame:
    """Left-join ``dim[value]`` onto ``df`` by ``key``; a missing key gives ``default``.

    ``dim`` is reduced to one row per key.  With ``small_left`` (the left side is
    a short result such as a top-k list) no key can be hot, and the join is a
    plain one that runs the left side once.
    """
    names = one_per_key(dim.select(key, value), key)
    joined = df.join(names, key, "left") if small_left else dimension_join(df, names, key, "left", max_broadcast_bytes)
    filled = F.coalesce(F.col(value), F.lit(default)) if default is not None else F.col(value)
    return joined.withColumn(out or value, filled)


def join_names(df: DataFrame, names: DataFrame, key: str, max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Inner join to a name table (one row per key); keys without a name drop out."""
    return df.join(maybe_broadcast(one_per_key(names, key), max_broadcast_bytes), key, "inner")


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates."""
    return a.unionByName(b)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Unique rows; nulls compare equal."""
    return df.distinct()


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both, each once."""
    return a.intersect(b)


def subtract_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``a`` whose key has no row in ``b``; ``a``'s repeats are kept.

    Nulls in keys match each other.
    """
    cond = [a[k].eqNullSafe(b[k]) for k in keys]
    return a.join(b.select(*keys), cond, "left_anti")


def cartesian(a: DataFrame, b: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """All pairs of rows.  The smaller side is broadcast when its size is proven small."""
    if row_count_at_most(b, max_broadcast_rows):
        return a.crossJoin(F.broadcast(b))
    return a.crossJoin(b)


def flat_map_values(df: DataFrame, key: str, array_col: str, out: str) -> DataFrame:
    """One row per array element, keeping the key; null or empty arrays give no row."""
    return df.select(key, F.explode(array_col).alias(out))


def group_values(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Each key's values as one ascending list, repeats kept."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))
