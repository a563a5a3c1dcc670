"""Streaming jobs that follow each client over time: failures in a row, and recoveries after an error.

Log lines come with the time at which their file arrived, in order of arrival.
A line from after its arrival, or older than a given span, does not count.  So
once the newest line is that span past an instant, nothing before the instant
can change any more; state about it is dropped, and results are settled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparklens.operators.logs import parse_access_log
from sparklens.operators.merge import bucket_versions
from sparklens.streaming.jobs import start
from sparklens.streaming.sinks import read_latest, upsert_writer

PAUSE = 3600
# Every line with a server error has this; the few others are told apart once parsed.
MAYBE_ERROR = """value rlike '" 5[0-9][0-9] '"""
ALERTS = "host string, streak_start timestamp, alert_time timestamp"


def answers_in_time(lines: DataFrame, latest: str) -> DataFrame:
    """Parsed lines no older at arrival than ``latest``, with a watermark on ``event_time``; repeated rows stay."""
    parsed = parse_access_log(lines, keep=("arrived_at", "value")).filter("parsed")
    oldest = F.col("arrived_at") - F.expr(f"INTERVAL {latest}")
    in_time = parsed.filter((F.col("event_time") <= F.col("arrived_at")) & (F.col("event_time") >= oldest))
    # A line as old as the watermark counts as late, so it stays a second behind.
    return in_time.withWatermark("event_time", f"{latest} 1 second")


def each_row_once(lines: DataFrame) -> DataFrame:
    """Drop repeated rows of :func:`answers_in_time`.  Every row given is remembered for a while, so leave out others first."""
    return lines.dropDuplicates(["file_name", "arrived_at", "value", "event_time"])


# ---------------------------------------------------------------- failures in a row


class Streak(NamedTuple):
    """Failed requests in a row: how many, and the seconds of the first and the last."""

    length: int = 0
    first: int = 0
    last: int = 0

    def after(self, second: int, failed: bool) -> Streak:
        if not failed:
            return Streak()
        if self.length and second - self.last <= PAUSE:
            return Streak(self.length + 1, self.first, second)
        return Streak(1, second, second)


def alerts_in(streak: Streak, lines: Iterable[tuple[int, bool]], least: int) -> tuple[Streak, list[tuple[int, int]]]:
    """The streak after the lines, and (first, alert) of each streak that reaches ``least`` in them."""
    found = []
    for second, failed in lines:
        streak = streak.after(second, failed)
        if streak.length == least:
            found.append((streak.first, second))
    return streak, found


def _follow(least: int):
    def run(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seconds, failed, length, first, last, had_open = state.get if state.exists else ([], [], 0, 0, 0, False)
        lines = list(zip(seconds, failed))
        if not state.hasTimedOut:
            for frame in frames:
                lines += zip(frame["second"].tolist(), frame["failed"].tolist())
        # Within a second the successful lines come first.
        lines.sort()
        now = state.getCurrentWatermarkMs() // 1000
        kept = [line for line in lines if line[0] > now]
        streak, settled = alerts_in(Streak(length, first, last), lines[: len(lines) - len(kept)], least)
        _, still_open = alerts_in(streak, kept, least)
        if kept or streak.length and streak.last + PAUSE > now:
            state.update(([s for s, _ in kept], [f for _, f in kept], *streak, bool(still_open)))
            state.setTimeoutTimestamp(1000 * (kept[-1][0] if kept else streak.last + PAUSE) + 1000)
        elif state.exists:
            state.remove()
        rows = [(key[0], a, b, True) for a, b in settled] + [(key[0], a, b, False) for a, b in still_open]
        if had_open and not still_open:
            # Takes back what was open.
            rows.append((key[0], None, None, False))
        if rows:
            made = pd.DataFrame(rows, columns=["host", "first", "alert", "settled"])
            yield made.astype({"first": "Int64", "alert": "Int64"})

    return run


def start_failure_alerts(
    lines: DataFrame, folder: str, name: str, checkpoint: str, least: int = 3, latest: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Alerts for clients with ``least`` failed requests in a row, without a success or an hour's pause between them.

    Settled alerts are appended under ``folder/settled``.  Those that a late line
    may still change are kept by host under ``folder/open`` and replaced as
    lines come in, so :func:`read_alerts` has the newest ones too.
    """
    requests = each_row_once(answers_in_time(lines, latest)).select(
        "host", F.unix_seconds("event_time").alias("second"), (F.col("status").cast("int") >= 400).alias("failed"), "event_time"
    )
    followed = requests.groupBy("host").applyInPandasWithState(
        _follow(least),
        "host string, first long, alert long, settled boolean",
        "seconds array<long>, failed array<boolean>, length long, first long, last long, had_open boolean",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    alerts = followed.select(
        "host", F.timestamp_seconds("first").alias("streak_start"), F.timestamp_seconds("alert").alias("alert_time"), "settled"
    )
    keep_open = upsert_writer(f"{folder}/open", ["host"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.filter("settled").drop("settled").write.mode("overwrite").parquet(f"{folder}/settled/batch_id={batch_id}")
            keep_open(batch.filter("not settled").drop("settled"), batch_id)
        finally:
            batch.unpersist()

    return start(alerts.writeStream.outputMode("append").foreachBatch(write), name, checkpoint, trigger)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far (host, streak_start, alert_time), those included that a late line may still change."""
    settled = spark.read.schema(ALERTS).parquet(f"{folder}/settled").select("host", "streak_start", "alert_time")
    if not bucket_versions(spark, f"{folder}/open"):
        return settled
    return settled.unionByName(read_latest(spark, f"{folder}/open").filter("streak_start is not null"))


# ---------------------------------------------------------------- recovery after an error


def start_error_log(
    lines: DataFrame, folder: str, name: str, checkpoint: str, latest: str = "4 days", trigger: dict | None = None
) -> StreamingQuery:
    """Append every server error (host, error_time, path, status) to ``folder/errors``."""
    errors = answers_in_time(lines.filter(MAYBE_ERROR), latest).filter(F.col("status").cast("int").between(500, 599))
    rows = each_row_once(errors).select("host", F.col("event_time").alias("error_time"), "path", "status")
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/errors")
    return start(writer, name, checkpoint, trigger)


def start_recoveries(
    lines: DataFrame, folder: str, name: str, checkpoint: str, within: str = "1 hour", latest: str = "4 days", trigger: dict | None = None
) -> StreamingQuery:
    """Join errors with later good answers to the same client, into ``folder/recoveries``.

    Both sides of the join have one row for each client and second.  They meet by
    client and stretch of time, as long as ``within``: an error looks for answers
    in its own stretch and in the next.  So it meets at most the seconds of two
    stretches, however busy its client is; of these a batch keeps the earliest.
    """
    code = F.col("status").cast("int")

    def seconds(given: DataFrame, condition, host: str, time: str) -> DataFrame:
        return answers_in_time(given, latest).filter(condition).select(F.col("host").alias(host), F.col("event_time").alias(time)).dropDuplicates([host, time])

    errors = seconds(lines.filter(MAYBE_ERROR), code.between(500, 599), "host", "error_time")
    good = seconds(lines, code < 400, "good_host", "good_time")
    length = F.expr(f"unix_seconds(timestamp_seconds(0) + INTERVAL {within})")
    own = F.floor(F.unix_seconds("error_time") / length)
    errors = errors.withColumn("stretch", F.explode(F.array(own, own + 1)))
    good = good.withColumn("good_stretch", F.floor(F.unix_seconds("good_time") / length))
    soon = F.expr(
        "host = good_host and stretch = good_stretch "
        f"and good_time > error_time and good_time <= error_time + INTERVAL {within}"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("host", "error_time").agg(F.min("good_time").alias("recovered_at"))
        first.write.mode("overwrite").parquet(f"{folder}/recoveries/batch_id={batch_id}")

    return start(errors.join(good, soon).writeStream.outputMode("append").foreachBatch(write), name, checkpoint, trigger)


def read_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every error so far with the next good answer to the same client and the seconds until then, null without one."""
    errors = spark.read.schema("host string, error_time timestamp, path string, status string").parquet(f"{folder}/errors")
    found = spark.read.schema("host string, error_time timestamp, recovered_at timestamp").parquet(f"{folder}/recoveries")
    first = found.groupBy("host", "error_time").agg(F.min("recovered_at").alias("recovered_at"))
    wait = F.unix_seconds("recovered_at") - F.unix_seconds("error_time")
    return errors.join(first, ["host", "error_time"], "left").select("host", "error_time", "path", "status", "recovered_at", wait.alias("wait_s"))
