"""Streaming sources: text log files and Parquet rating files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.sources.tables import ACCESS_LOG, RATINGS


def log_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(file_name, value): one row per line of each new text file under ``folder``.

    The folder must exist when the query is defined; a missing folder fails at
    start.  Files may sit in ``file_name=<name>`` sub-folders, whose name is then
    the file's name; otherwise the file's own name is used.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The path is an encoded address of a folder name that is itself escaped.
    named = F.regexp_extract("_metadata.file_path", r"/file_name=([^/]+)/", 1)
    for _ in range(2):
        named = F.url_decode(F.replace(named, F.lit("+"), F.lit("%2B")))
    own = F.col("_metadata.file_name")
    return reader.text(folder).select(F.when(named != "", named).otherwise(own).alias("file_name"), "value")


def rating_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating rows from new Parquet files under ``folder``, with the declared schema."""
    reader = spark.readStream.schema(RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def arrived_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(file_name, arrived_at, value) from Parquet files of log lines that land in ``folder`` in order of arrival."""
    reader = spark.readStream.schema(ACCESS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
