"""Jobs over daily station readings (station, obs_date, kind, value and flags).

Values of temperature kinds are tenths of a degree Celsius.  The exact-kind
minimum matches 'TMIN' as stored; the substring form keeps padded kinds; the
extremes job cleans kinds by trimming and upper-casing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.functions.scalar import celsius_to_fahrenheit, tenths_to_celsius
from sparklens.operators.quality import write_checked
from sparklens.operators.relational import distinct_rows, filter_contains, row_count_at_most
from sparklens.operators.temporal import last_known
from sparklens.session import scratch_path
from sparklens.sources import files
from sparklens.sources.tables import WEATHER_READINGS, read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather readings table with its declared schema."""
    return read_table(spark, data_dir, "weather_readings")


def readings_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless station readings with declared column types."""
    return files.scan_csv(spark, path, WEATHER_READINGS)


def station_min_temperature_of(df: DataFrame) -> DataFrame:
    """Lowest TMIN per station in tenths, Celsius and Fahrenheit, warmest station first."""
    mins = (
        df.filter(F.col("kind") == "TMIN")
        .groupBy("station")
        .agg(F.min("value").alias("min_temp"))
    )
    celsius = tenths_to_celsius("min_temp")
    out = mins.select(
        "station",
        "min_temp",
        F.round(celsius, 2).alias("min_c"),
        F.round(celsius_to_fahrenheit(celsius), 2).alias("min_f"),
    )
    return out.orderBy(F.col("min_c").desc_nulls_last(), F.col("station").asc())


def station_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest exact-'TMIN' reading per station, warmest station first."""
    return station_min_temperature_of(readings(spark, data_dir))


STATION_MIN_TEMPERATURE_SQL = """
SELECT station, min(value) AS min_temp,
       round(min(value) * 0.1, 2) AS min_c,
       round(min(value) * 0.1 * 9 / 5 + 32, 2) AS min_f
FROM weather_readings
WHERE kind = 'TMIN'
GROUP BY station
ORDER BY min_c DESC NULLS LAST, station
"""


def station_min_temperature_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose kind contains 'TMIN' (case-sensitive): lowest per station in Fahrenheit."""
    df = filter_contains(readings(spark, data_dir), "kind", "TMIN").filter(F.col("value").isNotNull())
    mins = df.groupBy("station").agg(F.min("value").alias("v"))
    return mins.select(
        "station", F.round(celsius_to_fahrenheit(tenths_to_celsius("v")), 2).alias("min_f")
    )


STATION_MIN_TEMPERATURE_SUBSTRING_SQL = """
SELECT station, round(min(value) * 0.1 * 9 / 5 + 32, 2) AS min_f
FROM weather_readings
WHERE contains(kind, 'TMIN') AND value IS NOT NULL
GROUP BY station
"""


def _extremes() -> list[Column]:
    return [F.min("tmin").alias("min_tmin"), F.max("tmax").alias("max_tmax"), F.count(F.lit(1)).alias("n_days")]


def _daily_extremes(df: DataFrame) -> DataFrame:
    """(station, obs_date, tmin, tmax) for every day with a known value of any kind."""
    kind = F.upper(F.trim(F.col("kind")))
    return df.filter(F.col("value").isNotNull()).groupBy("station", "obs_date").agg(
        F.min(F.when(kind == "TMIN", F.col("value"))).alias("tmin"),
        F.max(F.when(kind == "TMAX", F.col("value"))).alias("tmax"),
    )


def station_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: lowest TMIN, highest TMAX (kinds trimmed and upper-cased) and days observed.

    Rows are first reduced to one per (station, day) carrying that day's
    extremes, so the day count is a plain count and no distinct-aggregate
    expansion is needed; both steps combine map-side.
    """
    return _daily_extremes(readings(spark, data_dir)).groupBy("station").agg(*_extremes())


STATION_TEMPERATURE_EXTREMES_SQL = """
SELECT station,
       min(value) FILTER (WHERE upper(trim(kind, ' ')) = 'TMIN') AS min_tmin,
       max(value) FILTER (WHERE upper(trim(kind, ' ')) = 'TMAX') AS max_tmax,
       count(DISTINCT obs_date) AS n_days
FROM weather_readings
WHERE value IS NOT NULL
GROUP BY station
"""


def station_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar year: lowest TMIN, highest TMAX and days observed.

    Reduced to one row per station and day first, like ``station_temperature_extremes``,
    whose figures are those of all of a station's years together.
    """
    per_day = _daily_extremes(readings(spark, data_dir))
    year = F.floor(F.col("obs_date") / 10_000).cast("int").alias("year")
    return per_day.groupBy("station", year).agg(*_extremes())


STATION_YEARLY_EXTREMES_SQL = """
SELECT station, CAST(left(CAST(obs_date AS VARCHAR), 4) AS INT) AS year,
       min(value) FILTER (WHERE upper(trim(kind, ' ')) = 'TMIN') AS min_tmin,
       max(value) FILTER (WHERE upper(trim(kind, ' ')) = 'TMAX') AS max_tmax,
       count(DISTINCT obs_date) AS n_days
FROM weather_readings
WHERE value IS NOT NULL
GROUP BY station, year
"""


def distinct_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique reading rows, compared on all columns as stored."""
    return distinct_rows(readings(spark, data_dir))


DISTINCT_WEATHER_READINGS_SQL = "SELECT DISTINCT * FROM weather_readings"


def weather_quality_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicated readings flagged ``usable`` (no failed quality check, value known).

    Writes the usable rows to ``valid=true`` and the others, with a reason, to
    ``valid=false`` under ``out_dir``; returns every written row with its flag.
    """
    out = out_dir or scratch_path(spark, "weather_quality")
    df = readings(spark, data_dir).distinct()
    reason = (
        F.when(F.col("q_flag").isNotNull(), F.lit("failed quality check"))
        .when(F.col("value").isNull(), F.lit("value missing"))
    )
    usable, unusable = write_checked(df, reason, out)
    return usable.withColumn("usable", F.lit(True)).unionByName(unusable.drop("reason").withColumn("usable", F.lit(False)))


WEATHER_QUALITY_SPLIT_SQL = """
SELECT *, (q_flag IS NULL AND value IS NOT NULL) AS usable
FROM (SELECT DISTINCT * FROM weather_readings)
"""


def station_kind_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct station paired with every distinct kind, flagged when readings exist.

    The kinds side is broadcast once its size is proven small; the present
    pairs are one aggregate, joined back by (station, kind).
    """
    df = readings(spark, data_dir).select("station", "kind")
    present = df.distinct().withColumn("has_readings", F.lit(True))
    stations = df.select("station").distinct()
    kinds = df.select("kind").distinct()
    if row_count_at_most(kinds, 100_000):
        kinds = F.broadcast(kinds)
    grid = stations.crossJoin(kinds)
    joined = grid.join(present, ["station", "kind"], "left")
    return joined.select(
        "station", "kind", F.coalesce(F.col("has_readings"), F.lit(False)).alias("has_readings")
    )


STATION_KIND_GRID_SQL = """
WITH s AS (SELECT DISTINCT station FROM weather_readings),
     k AS (SELECT DISTINCT kind FROM weather_readings),
     p AS (SELECT DISTINCT station, kind FROM weather_readings)
SELECT s.station, k.kind,
       EXISTS (SELECT 1 FROM p WHERE p.station = s.station AND p.kind = k.kind) AS has_readings
FROM s CROSS JOIN k
"""


def _obs_day(date: str = "obs_date") -> Column:
    """Days since 1970 of a date given as yyyymmdd; null if there is no such day."""
    return F.unix_date(F.try_to_date(F.col(date).cast("string"), "yyyyMMdd"))


def station_filled_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's minimum temperature of every day with a TMIN reading, gaps filled with the last good one.

    ``age_days`` tells how old the value is: 0 for the day's own, null if there
    is neither an own nor an earlier one.  Readings are first reduced to one row
    per station and day.
    """
    good = F.when(F.col("q_flag").isNull(), F.col("value"))
    lows = readings(spark, data_dir).filter(F.upper(F.trim("kind")) == "TMIN").groupBy("station", "obs_date").agg(F.min(good).alias("low"))
    known = F.when(F.col("low").isNotNull(), F.struct("low", _obs_day().alias("day")))
    filled = lows.withColumn("known", last_known(known, ["station"], "obs_date"))
    return filled.select("station", "obs_date", F.col("known.low").alias("min_temp"), (_obs_day() - F.col("known.day")).alias("age_days"))


STATION_FILLED_MINIMUMS_SQL = """
WITH d AS (SELECT station, obs_date, min(value) FILTER (WHERE q_flag IS NULL) AS low,
                  strptime(CAST(obs_date AS VARCHAR), '%Y%m%d')::DATE AS day
           FROM weather_readings WHERE upper(trim(kind, ' ')) = 'TMIN' GROUP BY station, obs_date)
SELECT d.station, d.obs_date, g.low AS min_temp, CAST(d.day - g.day AS INT) AS age_days
FROM d ASOF LEFT JOIN (SELECT * FROM d WHERE low IS NOT NULL) g ON d.station = g.station AND d.obs_date >= g.obs_date
"""


def _daily_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, obs_date, high) in tenths: the greatest accepted TMAX reading of each day."""
    accepted = (F.upper(F.trim("kind")) == "TMAX") & F.col("value").isNotNull() & F.col("q_flag").isNull()
    return readings(spark, data_dir).filter(accepted).groupBy("station", "obs_date").agg(F.max("value").alias("high"))


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def station_monthly_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily high in Celsius, one row per station and year with a column for each month.

    The months are declared, so no job looks for them and all twelve columns are
    always there.
    """
    year = F.floor(F.col("obs_date") / 10_000).cast("int").alias("year")
    month = F.get(F.array(*map(F.lit, MONTHS)), F.floor(F.col("obs_date") / 100).cast("int") % 100 - 1)
    highs = _daily_highs(spark, data_dir).withColumn("month", month)
    return highs.groupBy("station", year).pivot("month", MONTHS).agg(F.round(tenths_to_celsius(F.avg("high")), 6))


_DAILY_HIGHS_SQL = """
WITH h AS (SELECT station, obs_date, max(value) AS high, strptime(CAST(obs_date AS VARCHAR), '%Y%m%d')::DATE AS day
           FROM weather_readings
           WHERE upper(trim(kind, ' ')) = 'TMAX' AND value IS NOT NULL AND q_flag IS NULL GROUP BY station, obs_date)
"""
STATION_MONTHLY_HIGHS_SQL = _DAILY_HIGHS_SQL + "SELECT station, CAST(year(day) AS INT) AS year, " + ", ".join(
    f"round(avg(high) FILTER (WHERE month(day) = {n}) * 0.1, 6) AS {month}" for n, month in enumerate(MONTHS, 1)
) + " FROM h GROUP BY ALL"


def station_moving_highs(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each day's high in Celsius with the mean of the ``days`` calendar days that end with it.

    The frame is a range of days and not of rows, so days without a high leave a
    gap instead of drawing in older ones.
    """
    span = Window.partitionBy("station").orderBy(_obs_day()).rangeBetween(1 - days, Window.currentRow)
    return _daily_highs(spark, data_dir).select(
        "station",
        "obs_date",
        tenths_to_celsius("high").alias("high"),
        F.round(tenths_to_celsius(F.avg("high").over(span)), 6).alias("mean_30d"),
        F.count("high").over(span).cast("int").alias("days"),
    )


STATION_MOVING_HIGHS_SQL = _DAILY_HIGHS_SQL + """
SELECT station, obs_date, high * 0.1 AS high, round(avg(high) OVER w * 0.1, 6) AS mean_30d, CAST(count(*) OVER w AS INT) AS days
FROM h WINDOW w AS (PARTITION BY station ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""
