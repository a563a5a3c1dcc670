"""Keyed merge of change rows into a versioned, bucketed Parquet table.

Without a transactional table format, the target is laid out as
``<target>/v=<n>/_bucket=<b>/``: rows are spread over ``buckets`` buckets by a
hash of their key, and a merge writes a new version holding only the buckets
its changes touch.  For each bucket, readers take the newest complete version
that contains it, so untouched buckets are never rewritten.  A change row
replaces the current row of its key when it is newer; keys not yet present
are inserted.  Because the winner of a key is a pure function of the rows
offered (latest non-null time first, then the higher value, nulls lowest),
merging the same changes again yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, target: str, complete_only: bool = True) -> list[int]:
    """Version numbers under ``target``: those whose write completed, or all of them."""
    fs, root = _jvm_fs(spark, target)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        if complete_only and not fs.exists(status.getPath().suffix("/_SUCCESS")):
            continue
        versions.append(int(name[2:]))
    return sorted(versions)


def next_version(spark: SparkSession, target: str) -> int:
    """A version number never used under ``target``, even by a write that failed midway."""
    versions = list_versions(spark, target, complete_only=False)
    return (versions[-1] + 1) if versions else 1


def read_current(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of an unbucketed versioned folder."""
    versions = list_versions(spark, target)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/v={versions[-1]}")


def bucket_versions(spark: SparkSession, target: str) -> dict[int, int]:
    """For each bucket, the newest complete version that holds it."""
    fs, _ = _jvm_fs(spark, target)
    newest: dict[int, int] = {}
    for v in list_versions(spark, target):
        for status in fs.listStatus(_jvm_fs(spark, f"{target}/v={v}")[1]):
            name = status.getPath().getName()
            if name.startswith(BUCKET + "="):
                newest[int(name.split("=", 1)[1])] = v
    return newest


def _read_buckets(
    spark: SparkSession, target: str, schema: T.StructType, where: dict[int, int], wanted
) -> DataFrame:
    paths = [f"{target}/v={v}/{BUCKET}={b}" for b, v in sorted(where.items()) if b in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_bucketed(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The current table: every bucket at its newest version."""
    where = bucket_versions(spark, target)
    return _read_buckets(spark, target, schema, where, set(where))


def fix_bucket_count(spark: SparkSession, target: str, buckets: int) -> None:
    """Note the number of buckets with the table, or refuse one that differs from it.

    A key's bucket depends on their number, so rows laid out with another would
    be missed and doubled.
    """
    fs, root = _jvm_fs(spark, target)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    known = [int(n.removeprefix("_buckets_")) for n in names if n.startswith("_buckets_")]
    if any(n != buckets for n in known):
        raise ValueError(f"{target} is laid out in {known[0]} buckets, not {buckets}")
    if not known:
        fs.mkdirs(_jvm_fs(spark, f"{target}/_buckets_{buckets}")[1])


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """One row per key: latest non-null ``time_col``; ties by higher ``value_col``; nulls lowest.

    Struct ordering puts nulls first, so the maximum of (time, value, ...) is
    exactly that winner.  The maximum is combined map-side before the shuffle.
    """
    others = [c for c in rows.columns if c not in set(keys)]
    rest = [F.col(c) for c in others if c not in (time_col, value_col)]
    best = F.max(F.struct(F.col(time_col), F.col(value_col), *rest))
    won = rows.groupBy(*keys).agg(best.alias("_w"))
    return won.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])


def merge_latest(
    spark: SparkSession,
    changes: DataFrame,
    target: str,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    buckets: int = 16,
    writers_per_bucket: int = 1,
) -> DataFrame:
    """Merge ``changes`` into the bucketed table at ``target`` and return the current table.

    ``buckets`` is part of the table's layout: it is stored with the table, and a
    merge with another number is refused.  ``writers_per_bucket`` tasks share the
    writing of a bucket.
    """
    fix_bucket_count(spark, target, buckets)
    schema = changes.schema
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    # At most ``buckets`` values reach the driver.
    touched = {r[0] for r in changes.select(bucket.alias(BUCKET)).distinct().collect()}
    where = bucket_versions(spark, target)
    current = _read_buckets(spark, target, schema, where, touched)
    merged = latest_per_key(current.unionByName(changes), keys, time_col, value_col)
    merged = merged.select(*schema.fieldNames()).withColumn(BUCKET, bucket)
    nxt = next_version(spark, target)
    share = F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(writers_per_bucket))
    merged.repartition(buckets * writers_per_bucket, BUCKET, share).write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{target}/v={nxt}")
    return read_bucketed(spark, target, schema)
