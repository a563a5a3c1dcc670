"""Streaming jobs.  Each returns the started query; callers wait on it or stop it.

``trigger`` defaults to processing everything available and then stopping
(``availableNow``), which suits scheduled runs; pass ``{"processingTime": ...}``
for a long-running query.  Restarting with the same ``checkpoint`` resumes
where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklens.operators.logs import host_of, parse_access_log, status_of
from sparklens.streaming.sinks import snapshot_writer, upsert_writer

AVAILABLE_NOW = {"availableNow": True}


def start(writer, name: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        writer.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def status_counts(lines: DataFrame) -> DataFrame:
    """Running (status, n) over a stream of log lines; '' collects lines without a status."""
    return lines.select(status_of().alias("status")).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def start_status_counts(
    lines: DataFrame, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emit the complete status-count table to the in-memory table ``name`` after each batch.

    There are at most a thousand status values, so the table stays small.
    """
    writer = status_counts(lines).writeStream.outputMode("complete").format("memory")
    return start(writer, name, checkpoint, trigger)


def start_status_snapshots(
    lines: DataFrame, folder: str, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the complete status-count table after each batch to ``folder/batch_id=<id>``."""
    writer = status_counts(lines).writeStream.outputMode("complete").foreachBatch(snapshot_writer(folder))
    return start(writer, name, checkpoint, trigger)


def start_host_counts(
    lines: DataFrame, folder: str, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running (host, n) for numeric client hosts; each batch sends only the hosts it changed,
    which replace their rows in the versioned table under ``folder``."""
    counts = lines.select(host_of().alias("host")).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_writer(folder, ["host"]))
    return start(writer, name, checkpoint, trigger)


def start_error_windows(
    lines: DataFrame, folder: str, name: str, checkpoint: str, window: str = "5 minutes", latest: str = "4 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running (window_start, requests, errors, error_share) by event time, into the versioned table under ``folder``.

    ``lines`` have the time they arrived at.  Lines later than ``latest``, or
    from after their arrival, do not count.  As files come in order of arrival,
    no counted line is older than the newest one by more than ``latest``, so the
    state of earlier windows is dropped without losing any.
    """
    parsed = parse_access_log(lines, keep=("arrived_at",)).filter("parsed")
    in_time = (F.col("event_time") <= F.col("arrived_at")) & (
        F.col("event_time") >= F.col("arrived_at") - F.expr(f"INTERVAL {latest}")
    )
    counts = (
        parsed.filter(in_time)
        .withWatermark("event_time", latest)
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").cast("int").between(500, 599)).alias("errors"))
        .select(F.col("w.start").alias("window_start"), "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_share"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_writer(folder, ["window_start"]))
    return start(writer, name, checkpoint, trigger)


def start_log_ingest(
    lines: DataFrame, folder: str, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append parsed lines (unparsed ones with null fields) to a Parquet folder.

    The file sink records each committed batch in the folder's metadata log, so
    a batch replayed after a restart is not written twice.
    """
    parsed = parse_access_log(lines)
    writer = parsed.writeStream.outputMode("append").format("parquet").option("path", folder)
    return start(writer, name, checkpoint, trigger)


def start_status_by_file(
    lines: DataFrame, folder: str, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append (file_name, status, n) for the files of each batch to ``folder/batch_id=<id>``.

    A file is read whole within one batch, so its counts are complete when
    appended and no aggregation state is carried between batches; the
    checkpoint holds the source's progress.  Readers sum rows per (file_name,
    status), which also covers a file name delivered again in a later batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_name", "status").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    tagged = lines.select("file_name", status_of().alias("status"))
    writer = tagged.writeStream.foreachBatch(write)
    return start(writer, name, checkpoint, trigger)


def start_rating_histogram(
    ratings: DataFrame, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running (rating, n) over a stream of rating rows, emitted whole to the memory table ``name``."""
    hist = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    writer = hist.writeStream.outputMode("complete").format("memory")
    return start(writer, name, checkpoint, trigger)


def per_file_status_totals(appended: DataFrame) -> DataFrame:
    """Final (file_name, status, n) from the rows appended by ``start_status_by_file``."""
    return appended.groupBy("file_name", "status").agg(F.sum("n").cast("bigint").alias("n"))
