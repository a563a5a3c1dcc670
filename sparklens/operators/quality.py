"""Validation: split a table into valid rows and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklens.sources import sinks


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """``reason`` is null for a valid row and names the failed check otherwise.

    Returns (valid rows, invalid rows with a ``reason`` column), both as lazy
    filters of the same input.
    """
    tagged = df.withColumn("reason", reason)
    return tagged.filter("reason is null").drop("reason"), tagged.filter("reason is not null")


def write_checked(df: DataFrame, reason: Column, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write all rows in one pass, valid ones to ``folder/valid=true`` and the others to ``folder/valid=false``.

    ``reason`` is null for a valid row and names the failed check otherwise.
    Returns both tables as written, the invalid rows with their ``reason``.
    """
    tagged = df.withColumn("reason", reason)
    sinks.write_parquet(tagged.withColumn("valid", F.col("reason").isNull()), folder, partition_by=["valid"])
    # The flag is data here and no column to look for, so that a table without rows can be read too.
    written = df.sparkSession.read.schema(tagged.withColumn("valid", F.lit(True)).schema).parquet(folder)
    return written.filter("valid").drop("valid", "reason"), written.filter("not valid").drop("valid")
