"""Access-log parsing with the JVM regex engine (no Python per line).

Two extractions serve the running counts: the client host is the leading run
of digits and dots when whitespace and '-' follow it, and the status is the
first three-digit field surrounded by whitespace; anything else gives ''.
The full parser reads the combined log format into typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading numeric host followed by whitespace and '-'.
HOST_PATTERN = r"^([0-9.]+)\s+-"
# First three-digit field with whitespace on both sides.
STATUS_PATTERN = r"\s([0-9]{3})\s"
# host ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "method path protocol" status size ...
LINE_PATTERN = (
    r"^(\S+) (\S+) (\S+) "
    r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "
    r'"(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-)'
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def host_of(value: str | Column = "value") -> Column:
    """The leading numeric host of a log line, or ''."""
    return F.regexp_extract(F.col(value) if isinstance(value, str) else value, HOST_PATTERN, 1)


def status_of(value: str | Column = "value") -> Column:
    """The first whitespace-delimited three-digit field of a log line, or ''."""
    return F.regexp_extract(F.col(value) if isinstance(value, str) else value, STATUS_PATTERN, 1)


def host_and_status(lines: DataFrame) -> DataFrame:
    """(host, status) of every line."""
    return lines.select(host_of().alias("host"), status_of().alias("status"))


# Separator placed between the captured fields by one regex replacement.  No
# captured field can hold a tab: the time field holds one space and the others
# are runs of non-whitespace.
_SEP = "\t"


def parse_access_log(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(file_name, host, event_time, method, path, status, size, parsed), one row per line.

    A line that does not match the format, or whose time is not a real
    calendar time, has every parsed field null and ``parsed`` false.  Columns
    named in ``keep`` (such as the raw ``value`` or ``arrived_at``) are carried along.

    The line is matched once and its nine captured fields are rewritten into
    one separated string, which is then split, instead of running the pattern
    once per field.
    """
    v = F.col("value")
    groups = _SEP.join(f"${i}" for i in range(1, 10))
    # Two projections: the split fields and the parse flag are computed once
    # per line, then every output column reads them.
    staged = lines.select(
        "*",
        F.split(F.regexp_replace(v, "(?s)" + LINE_PATTERN + ".*", groups), _SEP, -1).alias("_f"),
        v.rlike(LINE_PATTERN).alias("_m"),
    )

    def g(i: int) -> Column:
        return F.get(F.col("_f"), i - 1)

    staged = staged.withColumn("_t", F.try_to_timestamp(g(4), F.lit(TIME_FORMAT)))
    staged = staged.withColumn("_ok", F.col("_m") & F.col("_t").isNotNull())
    ok = F.col("_ok")
    size = F.when(g(9) == "-", F.lit(None)).otherwise(g(9).try_cast("bigint"))

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    fields = F.struct(
        when_ok(g(1)).alias("host"),
        when_ok(F.col("_t")).alias("event_time"),
        when_ok(g(5)).alias("method"),
        when_ok(g(6)).alias("path"),
        when_ok(g(8)).alias("status"),
        when_ok(size).cast("bigint").alias("size"),
        ok.alias("parsed"),
    )
    # A list of one: conditions on the fields then use the values, where they
    # would otherwise be moved before the parsing and each repeat it.
    return staged.select("file_name", F.inline(F.array(fields)), *keep)
