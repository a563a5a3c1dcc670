import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sparklens.streaming import jobs
from sparklens.streaming.sinks import read_latest, read_snapshots
from sparklens.streaming.sources import arrived_log_stream, log_file_stream


def deliver(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def run(query):
    query.awaitTermination()


# A made-up log line template (documentation address range); "junk" lines are
# deliberately broken input.
LINE = '192.0.2.{h} - - [01/Jan/2025:00:00:00 +0000] "GET / HTTP/1.1" {s} 1'


def test_status_counts_survive_a_restart(spark, workdir):
    inbox, ck = f"{workdir}/in", f"{workdir}/ck"
    deliver(inbox, "a.log", [LINE.format(h=1, s=200), LINE.format(h=2, s=200), LINE.format(h=1, s=404)])
    run(jobs.start_status_counts(log_file_stream(spark, inbox), "t_status", ck))
    deliver(inbox, "b.log", [LINE.format(h=3, s=200)])
    run(jobs.start_status_counts(log_file_stream(spark, inbox), "t_status", ck))
    got = {r["status"]: r["n"] for r in spark.table("t_status").collect()}
    assert got == {"200": 3, "404": 1}


def test_missing_folder_fails_at_start(spark, workdir):
    with pytest.raises(AnalysisException):
        log_file_stream(spark, f"{workdir}/nowhere")


def test_host_counts_update_changed_hosts_only(spark, workdir):
    inbox, ck, out = f"{workdir}/in", f"{workdir}/ck", f"{workdir}/hosts"
    deliver(inbox, "a.log", [LINE.format(h=1, s=200), LINE.format(h=2, s=200)])
    run(jobs.start_host_counts(log_file_stream(spark, inbox), out, "t_hosts", ck))
    deliver(inbox, "b.log", [LINE.format(h=1, s=200), "junk"])
    run(jobs.start_host_counts(log_file_stream(spark, inbox), out, "t_hosts", ck))
    got = {r["host"]: r["n"] for r in read_latest(spark, out).collect()}
    assert got == {"192.0.2.1": 2, "192.0.2.2": 1, "": 1}


def test_ingest_is_exactly_once_across_restarts(spark, workdir):
    inbox, ck, out = f"{workdir}/in", f"{workdir}/ck", f"{workdir}/table"
    deliver(inbox, "a.log", [LINE.format(h=1, s=200), "junk"])
    run(jobs.start_log_ingest(log_file_stream(spark, inbox), out, "t_ingest", ck))
    run(jobs.start_log_ingest(log_file_stream(spark, inbox), out, "t_ingest", ck))
    deliver(inbox, "b.log", [LINE.format(h=2, s=500)])
    run(jobs.start_log_ingest(log_file_stream(spark, inbox), out, "t_ingest", ck))
    rows = spark.read.parquet(out).collect()
    got = sorted((r.file_name, r.status or "", r.parsed) for r in rows)
    assert got == [("a.log", "", False), ("a.log", "200", True), ("b.log", "500", True)]


def test_status_by_file_and_snapshots(spark, workdir):
    inbox = f"{workdir}/in"
    deliver(inbox, "a.log", [LINE.format(h=1, s=200), LINE.format(h=1, s=200)])
    deliver(inbox, "b.log", [LINE.format(h=1, s=404)])
    counts, snaps = f"{workdir}/counts", f"{workdir}/snaps"
    run(jobs.start_status_by_file(log_file_stream(spark, inbox, 1), counts, "t_by_file", f"{workdir}/ck1"))
    run(jobs.start_status_snapshots(log_file_stream(spark, inbox, 1), snaps, "t_snaps", f"{workdir}/ck2"))
    got = {(r[0], r[1]): r[2] for r in jobs.per_file_status_totals(read_snapshots(spark, counts)).collect()}
    assert got == {("a.log", "200"): 2, ("b.log", "404"): 1}
    snap = read_snapshots(spark, snaps).collect()
    last = max(r.batch_id for r in snap)
    assert {(r.status, r.n) for r in snap if r.batch_id == last} == {("200", 2), ("404", 1)}
    assert len({r.batch_id for r in snap}) == 2


def test_rating_histogram_stream_resumes(spark, workdir):
    from sparklens.sources.tables import RATINGS
    from sparklens.streaming.sources import rating_file_stream

    inbox, ck = f"{workdir}/ratings", f"{workdir}/ck"
    spark.createDataFrame([(1, 1, 5, None), (1, 2, None, None), (2, 1, 5, None)], RATINGS).write.parquet(inbox)
    run(jobs.start_rating_histogram(rating_file_stream(spark, inbox), "t_hist", ck))
    spark.createDataFrame([(3, 1, 1, None), (3, 3, 5, None)], RATINGS).write.mode("append").parquet(inbox)
    run(jobs.start_rating_histogram(rating_file_stream(spark, inbox), "t_hist", ck))
    got = {r.rating: r.n for r in spark.table("t_hist").collect()}
    assert got == {5: 3, None: 1, 1: 1}


def test_error_windows_over_restarts(spark, workdir):
    # Log lines made up for the test: (arrival, request time, status).
    def deliver(rows):
        lines = [("f", a, f'h - - [{t} +0000] "GET /x HTTP/1.1" {s} 5') for a, t, s in rows]
        table = spark.createDataFrame(lines, "file_name string, at string, value string")
        table.select("file_name", F.to_timestamp("at").alias("arrived_at"), "value").write.mode("append").parquet(f"{workdir}/in")

    batches = [
        [("2025-01-01 00:10:00", "01/Jan/2025:00:05:00", 500), ("2025-01-01 00:10:00", "01/Jan/2025:00:04:59", 200),
         ("2025-01-01 00:10:00", "01/Jan/2025:00:10:01", 200)],
        [("2025-01-04 23:00:00", "01/Jan/2025:00:06:00", 200), ("2025-01-04 23:00:00", "04/Jan/2025:22:59:00", 503)],
        [("2025-01-09 00:00:00", "01/Jan/2025:00:06:00", 200)],
    ]
    for i, rows in enumerate(batches):
        deliver(rows)
        lines = arrived_log_stream(spark, f"{workdir}/in")
        jobs.start_error_windows(lines, f"{workdir}/out", f"windows{i}", f"{workdir}/checkpoint").awaitTermination()
    got = read_latest(spark, f"{workdir}/out").orderBy("window_start")
    assert [(r.window_start.strftime("%d %H:%M"), r.requests, r.errors, r.error_share) for r in got.collect()] == [
        ("01 00:00", 1, 0, 0.0), ("01 00:05", 2, 1, 0.5), ("04 22:55", 1, 1, 1.0),
    ]
