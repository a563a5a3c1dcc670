"""Failures in a row and recoveries over log lines made up for the test, delivered in several batches."""

import datetime as dt
import random

from sparklens.streaming import clients
from sparklens.streaming.sources import arrived_log_stream

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def line(host, second, status, path="/"):
    at = START + dt.timedelta(seconds=second)
    return f'{host} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" {status} 1'


def deliver(spark, folder, arrived, lines):
    rows = [(f"f{arrived}", START + dt.timedelta(seconds=arrived), value) for value in lines]
    spark.createDataFrame(rows, "file_name string, arrived_at timestamp, value string").coalesce(1).write.mode("append").parquet(folder)


def seconds(t):
    return None if t is None else int((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds())


def alerts(spark, base):
    return sorted((r.host, seconds(r.streak_start), seconds(r.alert_time)) for r in clients.read_alerts(spark, f"{base}/out").collect())


def test_late_line_takes_back_an_open_alert(spark, workdir):
    def run(arrived, *lines):
        deliver(spark, f"{workdir}/in", arrived, lines)
        stream = arrived_log_stream(spark, f"{workdir}/in")
        clients.start_failure_alerts(stream, f"{workdir}/out", f"alerts{arrived}", f"{workdir}/check").awaitTermination()
        return alerts(spark, workdir)

    assert run(100, line("a", 10, 500), line("a", 20, 404), line("a", 30, 500), line("a", 30, 500)) == [("a", 10, 30)]
    # A success between them arrives late; the line at second 30 and its copy were one row.
    assert run(200, line("a", 25, 200), line("b", 150, 500)) == []
    assert run(300, line("a", 40, 500), line("a", 50, 500), line("b", 160, 500), line("b", 160, 501)) == [("a", 30, 50), ("b", 150, 160)]
    # Hours later the alerts are settled, and the streak of b is over.
    assert run(9000, line("b", 8990, 500), line("b", 8991, 500), line("c", 8992, 200)) == [("a", 30, 50), ("b", 150, 160)]
    assert run(30000, line("b", 30000, 500)) == [("a", 30, 50), ("b", 150, 160)]


def expected(lines):
    found, by_host = [], {}
    for host, second, status in lines:
        by_host.setdefault(host, []).append((second, status >= 400))
    for host, given in by_host.items():
        streak = []
        for second, failed in [*sorted(given), (10**9, False)]:
            if streak and (not failed or second - streak[-1] > 3600):
                found += [(host, streak[0], streak[2])] if len(streak) > 2 else []
                streak = []
            streak += [second] if failed else []
    return sorted(found)


def test_alerts_and_recoveries_do_not_depend_on_batches(spark, workdir):
    rng = random.Random(3)
    arrivals = sorted(rng.sample(range(4000, 60_000), 12))
    files = [[(rng.choice("abcd"), a - rng.randint(0, 3600), rng.choice([200, 404, 500, 503])) for _ in range(25)] for a in arrivals]
    files = [list(dict.fromkeys(f)) for f in files]
    for part in (0, 5, 9):
        for a, lines in list(zip(arrivals, files))[part : {0: 5, 5: 9, 9: 12}[part]]:
            deliver(spark, f"{workdir}/in", a, [line(*x) for x in lines])
        for begin in (clients.start_failure_alerts, clients.start_error_log, clients.start_recoveries):
            stream = arrived_log_stream(spark, f"{workdir}/in")
            begin(stream, f"{workdir}/out", f"{begin.__name__}{part}", f"{workdir}/{begin.__name__}").awaitTermination()
    lines = [x for f in files for x in f]
    assert alerts(spark, workdir) == expected(lines)
    wanted = []
    for host, second, status in lines:
        if status >= 500:
            good = [s for h, s, c in lines if h == host and c < 400 and second < s <= second + 3600]
            wanted.append((host, second, str(status), min(good, default=None), min(good) - second if good else None))
    found = [(r.host, seconds(r.error_time), r.status, seconds(r.recovered_at), r.wait_s) for r in clients.read_recoveries(spark, f"{workdir}/out").collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_recovery_state_holds_errors_only_and_meets_by_time(spark, workdir):
    """A busy client's errors are not compared with all its answers, and good lines are not remembered to drop repeats of errors."""
    lines = [line("a", s, 500 if s % 100 == 0 else 200) for s in range(0, 4000, 10)]
    deliver(spark, f"{workdir}/in", 4000, lines)
    stream = arrived_log_stream(spark, f"{workdir}/in")
    log = clients.start_error_log(stream, f"{workdir}/out", "busy_errors", f"{workdir}/errors")
    log.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in log.recentProgress) == 40
    found = clients.start_recoveries(stream, f"{workdir}/out", "busy_recoveries", f"{workdir}/recoveries")
    found.awaitTermination()
    join = next(x for x in found._jsq.explainInternal(False).splitlines() if "StreamingSymmetricHashJoin" in x)
    assert "stretch" in join.split("Inner")[0]
    assert {r.wait_s for r in clients.read_recoveries(spark, f"{workdir}/out").collect()} == {10}
