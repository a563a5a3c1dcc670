"""Batch jobs over the access log (file_name, arrived_at, value).

Parsing runs in the JVM.  Per-host and per-status aggregates combine map-side,
so the busiest client (a large share of all lines) does not make a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from sparklens.functions.scalar import utc_date
from sparklens.operators.logs import LINE_PATTERN, host_and_status, parse_access_log
from sparklens.operators.quality import write_checked
from sparklens.operators.ranking import top_k
from sparklens.operators.temporal import with_next
from sparklens.session import scratch_path
from sparklens.sources.tables import read_table


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log table (file_name, arrived_at, value)."""
    return read_table(spark, data_dir, "access_log")


def access_log_host_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client host and HTTP status of every line, '' where a pattern does not match."""
    return host_and_status(access_log(spark, data_dir))


ACCESS_LOG_HOST_STATUS_SQL = r"""
SELECT coalesce(regexp_extract(value, '^([0-9.]+)\s+-', 1), '') AS host,
       coalesce(regexp_extract(value, '\s([0-9]{3})\s', 1), '') AS status
FROM access_log
"""


def parsed_lines(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that parse, with their typed fields (and any ``keep`` columns)."""
    lines = access_log(spark, data_dir)
    return parse_access_log(lines, keep).filter("parsed")


def access_log_parsed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line; write parsed rows to ``valid=true`` and the text of the others to ``valid=false`` under ``out_dir``.

    Returns all rows as written: parsed ones with their fields, unparsed ones
    with null fields and ``parsed`` false.
    """
    out = out_dir or scratch_path(spark, "access_log_parsed")
    full = parse_access_log(access_log(spark, data_dir), keep=("value",))
    # Only a line that failed is kept as it was.
    full = full.withColumn("value", F.when(~F.col("parsed"), F.col("value")))
    good, bad = write_checked(full, F.when(~F.col("parsed"), F.lit("not in the log format")), out)
    return good.drop("value").unionByName(bad.drop("value", "reason"))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines per UTC day of the event (not of arrival) and status."""
    p = parsed_lines(spark, data_dir)
    return p.groupBy(utc_date("event_time").alias("day"), "status").agg(F.count(F.lit(1)).alias("n"))


def top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hosts with most parsed lines, with their share of 5xx statuses."""
    p = parsed_lines(spark, data_dir)
    code = F.col("status").cast("int")
    per_host = p.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(code.between(500, 599)).alias("errors"),
    )
    best = top_k(per_host, [F.col("n").desc(), F.col("host").asc()], k)
    return best.select(
        "rank", "host", "n", "errors", (F.col("errors") / F.col("n")).alias("error_share")
    ).orderBy("rank")


def visitor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client host, separated by more than ``gap_minutes`` without a request.

    Lines are first joined into visits within each day, then visits across
    midnight are joined, so the lines of the busiest client are never ordered
    in one task.
    """
    lines = access_log(spark, data_dir).distinct()
    hits = parse_access_log(lines).filter("parsed").select("host", "event_time", "path", "size")
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def openings(start: str, end: str, *within: Column) -> tuple[Column, WindowSpec]:
        """The start of each row that opens a visit, else null, and the rows up to each row."""
        rows = Window.partitionBy("host", *within).orderBy(start)
        previous = F.lag(end).over(rows)
        opens = F.when(previous.isNull() | (F.col(start) - previous > gap), F.col(start))
        return opens, rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    opens, rows = openings("event_time", "event_time", utc_date("event_time"))
    parts = hits.withColumn("_opens", opens).withColumn("part", F.last("_opens", ignorenulls=True).over(rows))
    per_path = parts.groupBy("host", "part", "path").agg(
        F.max("event_time").alias("until"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")
    )
    ends = per_path.groupBy("host", "part").agg(F.max("until").alias("until"))
    opens, rows = openings("part", "until")
    visits = ends.withColumn("_opens", opens).select(
        "host", "part", F.last("_opens", ignorenulls=True).over(rows).alias("session_start")
    )
    return per_path.join(visits, ["host", "part"]).groupBy("host", "session_start").agg(
        F.max("until").alias("session_end"),
        F.sum("n").alias("requests"),
        F.count_distinct("path").alias("paths"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
    )


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: parsed lines, lines more than an hour older than the file, and the worst delay."""
    p = parsed_lines(spark, data_dir, keep=("arrived_at",))
    delay = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    per_file = p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > F.lit(3_600_000_000)).alias("late"),
        F.max(delay).alias("_max_us"),
    )
    return per_file.select(
        "file_name",
        "lines",
        "late",
        F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def approx_distinct_hosts_per_status(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct host strings per status ('' counts as a value)."""
    hs = access_log_host_status(spark, data_dir)
    return hs.groupBy("status").agg(F.approx_count_distinct("host", rsd).alias("hosts"))


# Reference SQL (DuckDB dialect): the same line pattern, in RE2.
_P = LINE_PATTERN
PARSED_CTE = f"""
WITH raw AS (
  SELECT file_name, arrived_at, value,
         try_strptime(regexp_extract(value, '{_P}', 4), '%d/%b/%Y:%H:%M:%S %z') AS t,
         regexp_matches(value, '{_P}') AS m
  FROM access_log
), parsed AS (
  SELECT file_name, arrived_at,
         CASE WHEN m AND t IS NOT NULL THEN regexp_extract(value, '{_P}', 1) END AS host,
         CASE WHEN m AND t IS NOT NULL THEN t END AS event_time,
         CASE WHEN m AND t IS NOT NULL THEN regexp_extract(value, '{_P}', 5) END AS method,
         CASE WHEN m AND t IS NOT NULL THEN regexp_extract(value, '{_P}', 6) END AS path,
         CASE WHEN m AND t IS NOT NULL THEN regexp_extract(value, '{_P}', 8) END AS status,
         CASE WHEN m AND t IS NOT NULL THEN TRY_CAST(nullif(regexp_extract(value, '{_P}', 9), '-') AS BIGINT) END AS size,
         (m AND t IS NOT NULL) AS parsed
  FROM raw
)
"""
ACCESS_LOG_PARSED_SQL = PARSED_CTE + (
    "SELECT file_name, host, event_time, method, path, status, size, parsed FROM parsed"
)
DAILY_STATUS_COUNTS_SQL = PARSED_CTE + (
    "SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS n "
    "FROM parsed WHERE parsed GROUP BY 1, 2"
)
TOP_HOSTS_SQL = PARSED_CTE + """
, h AS (SELECT host, count(*) AS n,
               count(*) FILTER (WHERE CAST(status AS INT) BETWEEN 500 AND 599) AS errors
        FROM parsed WHERE parsed GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY n DESC, host) AS INT) AS rank, host, n, errors,
       errors / n AS error_share
FROM h ORDER BY rank LIMIT 10
"""
LATE_LOG_LINES_SQL = PARSED_CTE + """
, d AS (SELECT file_name, epoch_us(arrived_at) - epoch_us(event_time) AS us FROM parsed WHERE parsed)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE us > 3600000000) AS late,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY file_name
"""
STATUS_COUNTS_SQL = (
    "WITH hs AS (" + ACCESS_LOG_HOST_STATUS_SQL + ") SELECT status, count(*) AS n FROM hs GROUP BY status"
)
HOST_COUNTS_SQL = (
    "WITH hs AS (" + ACCESS_LOG_HOST_STATUS_SQL + ") SELECT host, count(*) AS n FROM hs GROUP BY host"
)
STATUS_BY_FILE_SQL = r"""
SELECT file_name, coalesce(regexp_extract(value, '\s([0-9]{3})\s', 1), '') AS status, count(*) AS n
FROM access_log GROUP BY 1, 2
"""
VISITOR_SESSIONS_SQL = PARSED_CTE.replace("FROM access_log", "FROM (SELECT DISTINCT * FROM access_log)") + """
, g AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS idle
        FROM parsed WHERE parsed),
  v AS (SELECT *, count(*) FILTER (WHERE idle IS NULL OR idle > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY host ORDER BY event_time) AS visit FROM g)
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       count(DISTINCT path) AS paths, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
"""
ERROR_WINDOWS_SQL = PARSED_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE CAST(status AS INT) BETWEEN 500 AND 599) AS errors, errors / requests AS error_share
FROM parsed
WHERE parsed AND event_time <= arrived_at AND event_time >= arrived_at - INTERVAL 4 DAY
GROUP BY window_start
"""


def delivered_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines, those of a file delivered twice only once."""
    return parse_access_log(access_log(spark, data_dir).distinct()).filter("parsed")


_ONCE_CTE = PARSED_CTE.replace("FROM access_log", "FROM (SELECT DISTINCT * FROM access_log)")


def error_aftermath(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Per path, what clients did within ``minutes`` after a server error: tried again, went elsewhere or gave up.

    Lines are first counted per host, path and second.  Only the next request is
    looked for, never all that follow.
    """
    error = F.col("status").cast("int").between(500, 599)
    lines = delivered_once(spark, data_dir).select("host", "path", F.unix_seconds("event_time").alias("second"), error.alias("error"))
    requests = lines.groupBy("host", "path", "second").agg(F.count_if("error").alias("errors"))
    followed = with_next(requests, "second", 60 * minutes, {"again": ["host", "path"], "next": ["host"]}).filter("errors > 0")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("errors"))), F.lit(0))
    return followed.groupBy("path").agg(
        F.sum("errors").alias("errors"),
        total(F.col("again").isNotNull()).alias("retried"),
        total(F.col("again").isNull() & F.col("next").isNotNull()).alias("moved_on"),
        total(F.col("next").isNull()).alias("gave_up"),
    )


ERROR_AFTERMATH_SQL = _ONCE_CTE + """
, l AS (SELECT host, path, event_time AS t, status FROM parsed WHERE parsed),
  e AS (SELECT path,
               EXISTS (SELECT 1 FROM l n WHERE n.host = l.host AND n.t > l.t AND n.t <= l.t + INTERVAL 10 MINUTE) AS more,
               EXISTS (SELECT 1 FROM l n WHERE n.host = l.host AND n.path = l.path AND n.t > l.t AND n.t <= l.t + INTERVAL 10 MINUTE) AS again
        FROM l WHERE CAST(status AS INT) BETWEEN 500 AND 599)
SELECT path, count(*) AS errors, count(*) FILTER (WHERE again) AS retried,
       count(*) FILTER (WHERE more AND NOT again) AS moved_on, count(*) FILTER (WHERE NOT more) AS gave_up
FROM e GROUP BY path
"""

# A table function: every beginning of a path that ends in a slash, its query and fragment left out.
PATH_SECTIONS = r"""
CREATE OR REPLACE TEMPORARY FUNCTION path_sections(path STRING) RETURNS TABLE(section STRING) RETURN
SELECT explode(transform(sequence(1, size(parts) - 1), i -> array_join(slice(parts, 1, i), '/') || '/'))
FROM (SELECT split(regexp_extract(path, '^[^?#]*', 0), '/', -1) AS parts)
WHERE startswith(path, '/')
"""


def site_section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, visitors, errors and bytes of every section of the site, with all that lies beneath it.

    Lines are counted per path and host before the paths are taken apart, and
    per section and host before hosts are counted.
    """
    spark.sql(PATH_SECTIONS)
    lines = delivered_once(spark, data_dir)
    per_path = lines.groupBy("path", "host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").cast("int") >= 400).alias("errors"), F.sum("size").alias("bytes")
    )
    return spark.sql(
        """
        WITH visits AS (
          SELECT section, host, sum(requests) AS requests, sum(errors) AS errors, sum(bytes) AS bytes
          FROM {per_path}, LATERAL path_sections(path) GROUP BY section, host)
        SELECT section, sum(requests) AS requests, count(*) AS visitors, sum(errors) AS errors, coalesce(sum(bytes), 0) AS bytes
        FROM visits GROUP BY section
        """,
        per_path=per_path,
    )


SITE_SECTION_TRAFFIC_SQL = _ONCE_CTE + r"""
, p AS (SELECT *, string_split(regexp_extract(path, '^[^?#]*'), '/') AS parts FROM parsed WHERE parsed AND starts_with(path, '/')),
  s AS (SELECT *, unnest(range(1, len(parts))) AS depth FROM p)
SELECT array_to_string(parts[1:depth], '/') || '/' AS section, count(*) AS requests, count(DISTINCT host) AS visitors,
       count(*) FILTER (WHERE CAST(status AS INT) >= 400) AS errors, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM s GROUP BY section
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the visitors of each first month, how many come back in each month after, up to the last month of the log."""
    month = F.trunc(utc_date("event_time"), "month").alias("month")
    active = parsed_lines(spark, data_dir).select("host", month).distinct()
    first = active.groupBy("host").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int")
    returned = active.join(first, "host").groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("came"))
    sizes = returned.filter("months_later = 0").select("cohort", F.col("came").alias("new_visitors"))
    # One row for each month.
    latest = returned.agg(F.max(F.add_months("cohort", F.col("months_later"))).alias("latest"))
    every = F.explode(F.sequence(F.lit(0), F.months_between("latest", "cohort").cast("int"))).alias("months_later")
    grid = sizes.join(F.broadcast(latest)).select("cohort", "new_visitors", every)
    came = F.coalesce("came", F.lit(0))
    return grid.join(returned, ["cohort", "months_later"], "left").select(
        "cohort", "months_later", "new_visitors", came.alias("returned"), (came / F.col("new_visitors")).alias("retention")
    )


VISITOR_RETENTION_SQL = PARSED_CTE + """
, a AS (SELECT DISTINCT host, CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month FROM parsed WHERE parsed),
  f AS (SELECT host, min(month) AS cohort FROM a GROUP BY host),
  n AS (SELECT cohort, count(*) AS new_visitors FROM f GROUP BY cohort),
  g AS (SELECT cohort, new_visitors, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM a)) + 1)) AS months_later FROM n)
SELECT g.cohort, CAST(g.months_later AS INT) AS months_later, new_visitors, count(a.host) AS returned, count(a.host) / new_visitors AS retention
FROM g LEFT JOIN (SELECT f.cohort, a.* FROM a JOIN f USING (host)) a
  ON a.cohort = g.cohort AND date_diff('month', g.cohort, a.month) = g.months_later
GROUP BY g.cohort, g.months_later, new_visitors
"""

# Lines that are no older at arrival than {latest}, each row once.
_IN_TIME_CTE = _ONCE_CTE + """
, l AS (SELECT host, event_time AS t, path, status, CAST(status AS INT) AS code FROM parsed
        WHERE parsed AND event_time <= arrived_at AND event_time >= arrived_at - INTERVAL {latest})
"""
FAILURE_ALERTS_SQL = _IN_TIME_CTE.replace("{latest}", "1 HOUR") + """
, o AS (SELECT *, code >= 400 AS failed, lag(code >= 400) OVER w AS before, lag(t) OVER w AS earlier FROM l WINDOW w AS (PARTITION BY host ORDER BY t, code >= 400)),
  s AS (SELECT *, count(*) FILTER (WHERE NOT coalesce(before, false) OR t - earlier > INTERVAL 1 HOUR)
                  OVER (PARTITION BY host ORDER BY t, failed ROWS UNBOUNDED PRECEDING) AS streak FROM o)
SELECT host, min(t) AS streak_start, list(t ORDER BY t)[3] AS alert_time FROM s WHERE failed GROUP BY host, streak HAVING count(*) >= 3
"""
ERROR_RECOVERY_SQL = _IN_TIME_CTE.replace("{latest}", "4 DAY") + """
, e AS (SELECT host, t AS error_time, path, status,
               (SELECT min(g.t) FROM l g WHERE g.host = l.host AND g.code < 400 AND g.t > l.t AND g.t <= l.t + INTERVAL 1 HOUR) AS recovered_at
        FROM l WHERE code BETWEEN 500 AND 599)
SELECT *, date_diff('second', error_time, recovered_at) AS wait_s FROM e
"""
