"""Streaming sinks built on ``foreachBatch``: per-batch snapshots and keyed upserts.

Both write one folder per micro-batch id.  A batch replayed after a failure
rewrites its own folder with the same rows, so the output is the same as if
it had run once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators.merge import BUCKET, bucket_versions, fix_bucket_count


def snapshot_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """Write each batch's whole result to ``folder/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All snapshots, with their ``batch_id``."""
    return spark.read.parquet(folder)


def upsert_writer(folder: str, keys: Sequence[str], buckets: int = 16) -> Callable[[DataFrame, int], None]:
    """Replace the rows of the keys a batch changed, rewriting only their buckets.

    The table under ``folder`` has the bucketed, versioned layout of
    ``operators.merge``.  Batch ``b`` writes version ``v=<b+1>`` with the
    buckets its rows fall in: the previous rows of those buckets without the
    batch's keys, plus the batch's rows.  A replayed batch recomputes the same
    rows from the same earlier versions and rewrites its own version folder.
    """
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fix_bucket_count(spark, folder, buckets)
        mine = batch_id + 1
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
        batch = batch.withColumn(BUCKET, bucket).persist()
        try:
            # At most ``buckets`` values reach the driver.
            touched = {r[0] for r in batch.select(BUCKET).distinct().collect()}
            earlier = {b: v for b, v in bucket_versions(spark, folder).items() if v < mine}
            paths = [f"{folder}/v={v}/{BUCKET}={b}" for b, v in sorted(earlier.items()) if b in touched]
            merged = batch
            if paths:
                current = spark.read.parquet(*paths).withColumn(BUCKET, bucket)
                kept = current.join(batch.select(*keys), keys, "left_anti")
                merged = kept.unionByName(batch.select(*current.columns))
            merged.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{folder}/v={mine}")
        finally:
            batch.unpersist()

    return write


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current keyed table written by ``upsert_writer``: each bucket at its newest version."""
    where = bucket_versions(spark, folder)
    if not where:
        raise FileNotFoundError(f"no complete version under {folder}")
    return spark.read.parquet(*[f"{folder}/v={v}/{BUCKET}={b}" for b, v in sorted(where.items())])


def replace_keys(folder: str, keys: Sequence[str], first: DataFrame, extend: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add a batch to a keyed table whose new rows depend on the rows that its keys had before.

    ``first`` are the batch's rows if the table holds none of its keys.
    ``extend`` gets the earlier rows of those keys and gives the rows that replace
    them.  Returns the current table.
    """
    spark = first.sparkSession
    known = bucket_versions(spark, folder)
    rows = first
    if known:
        rows = extend(read_latest(spark, folder).join(first.select(*keys).distinct(), list(keys), "left_semi"))
    upsert_writer(folder, keys)(rows, max(known.values(), default=0))
    return read_latest(spark, folder)
