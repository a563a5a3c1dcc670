"""Jobs over the people table (id, name, age, friend_count).

Counts and means per age, teenager counts through SQL, the top ages by mean
friend count (rounded mean and the SQL count ratio), list-valued projections,
validation with a quarantine, sampling and a JSON round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators.quality import write_checked
from sparklens.operators.ranking import top_k
from sparklens.operators.relational import derive_columns, project_columns
from sparklens.session import scratch_path
from sparklens.sources import files, sinks
from sparklens.sources.tables import FRIENDS, read_table


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people table with its declared schema."""
    return read_table(spark, data_dir, "friends")


# Teenagers per age, as SQL text over a view named by the caller.
TEEN_COUNTS_SQL = """
SELECT age, count(*) AS n
FROM {view}
WHERE age BETWEEN 13 AND 19
GROUP BY age
ORDER BY age
"""


def teen_counts(df: DataFrame, view: str = "people") -> DataFrame:
    """Teenagers per age by SQL text over ``df`` registered as ``view``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(TEEN_COUNTS_SQL.format(view=view))


def teen_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19 per age, counted by SQL over the ``people`` view."""
    return teen_counts(people(spark, data_dir))


def age_at_most(df: DataFrame, max_age: int = 21) -> DataFrame:
    """People aged ``max_age`` or less (the bound itself is kept); unknown ages drop out."""
    return df.filter(F.col("age") <= max_age).select(
        F.col("id").cast("bigint"),
        F.col("name").cast("string"),
        F.col("age").cast("int"),
        F.col("friend_count").cast("int"),
    )


def friends_age_21_or_under_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 'under 21' list from a headered people file whose types are inferred."""
    raw = files.scan_csv_inferred(spark, path, text_columns=("name",), multi_line=True)
    return age_at_most(raw, 21)


def count_by_age(df: DataFrame) -> DataFrame:
    """Rows per age; unknown ages form one group."""
    return df.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def friends_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people rows for each age."""
    return count_by_age(people(spark, data_dir))


def friends_age_plus_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's id, name and age, with age + 10."""
    df = project_columns(people(spark, data_dir), ["id", "name", "age"])
    return derive_columns(df, age_plus_10=F.col("age") + 10)


def mean_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean friend count per age."""
    df = people(spark, data_dir)
    return df.groupBy("age").agg(F.avg("friend_count").alias("mean_friends"))


def top_ages_by_mean_friends(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Ages with the highest mean friend count, rounded to 2 decimals."""
    df = people(spark, data_dir)
    means = df.groupBy("age").agg(F.round(F.avg("friend_count"), 2).alias("avg"))
    order = [F.col("avg").desc_nulls_last(), F.col("age").asc_nulls_last()]
    return top_k(means, order, k).select("rank", "age", "avg")


# Count, sum and their exact two-decimal ratio per age; the ratio divides by
# count(*), so rows without a friend count pull the mean down.
FRIEND_RATIO_SQL = """
WITH per_age AS (
  SELECT age, count(*) AS cnt, sum(friend_count) AS total
  FROM {view}
  GROUP BY age
), ratio AS (
  SELECT age, cnt, total,
         CAST(CAST(total AS DECIMAL(20, 0)) / cnt AS DECIMAL(10, 2)) AS avg
  FROM per_age
), best AS (
  SELECT * FROM ratio ORDER BY avg DESC NULLS LAST, age ASC NULLS LAST LIMIT {k}
)
SELECT CAST(row_number() OVER (ORDER BY avg DESC NULLS LAST, age ASC NULLS LAST) AS INT) AS rank,
       age, cnt, total, avg
FROM best
ORDER BY rank
"""


def top_ages_by_friend_ratio(
    spark: SparkSession, data_dir: str, k: int = 5, view: str = "people"
) -> DataFrame:
    """Top k ages by friend sum over row count, as SQL text over a named view."""
    people(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(FRIEND_RATIO_SQL.format(view=view, k=int(k)))


def _x() -> F.Column:
    return F.col("friend_count").cast("bigint")


def friend_count_power_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """[x, x squared] per person, as 64-bit integers; a null count gives [null, null]."""
    x = _x()
    return people(spark, data_dir).select("id", F.array(x, x * x).alias("powers"))


def friend_count_power_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-map each known count x into rows (1, x) and (2, x squared)."""
    x = _x()
    pairs = F.array(
        F.struct(F.lit(1).alias("position"), x.alias("value")),
        F.struct(F.lit(2).alias("position"), (x * x).alias("value")),
    )
    df = people(spark, data_dir).filter(x.isNotNull())
    return df.select("id", F.inline(pairs))


def friend_count_nested_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten one level of [[x], [x, x squared]]: the two inner lists become rows."""
    x = _x()
    nested = F.array(F.array(x), F.array(x, x * x))
    df = people(spark, data_dir).filter(x.isNotNull())
    return df.select(
        "id",
        F.posexplode(nested).alias("pos", "items"),
    ).select("id", (F.col("pos") + 1).cast("int").alias("position"), "items")


def friend_count_cube_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of x cubed over all rows, as an exact 64-bit integer."""
    x = _x()
    return people(spark, data_dir).agg(F.sum(x * x * x).alias("total"))


def friend_count_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest friend count, with the number of rows holding each.

    One scan: rows are first counted per distinct value (combined map-side), and
    the extremes are read off that short table.
    """
    per_value = (
        people(spark, data_dir)
        .filter(F.col("friend_count").isNotNull())
        .groupBy("friend_count")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_value.agg(
        F.min("friend_count").alias("min_count"),
        F.min_by("n", "friend_count").alias("n_min"),
        F.max("friend_count").alias("max_count"),
        F.max_by("n", "friend_count").alias("n_max"),
    )


def friends_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate people, keep valid rows, quarantine the rest with a reason.

    Valid: age known and within 0..130, friend count known and not negative.
    Writes both, to ``valid=true`` and ``valid=false`` under ``out_dir``, and
    returns the valid table as written.
    """
    out = out_dir or scratch_path(spark, "friends_clean")
    df = people(spark, data_dir).distinct()
    reason = (
        F.when(F.col("age").isNull(), F.lit("age missing"))
        .when(~F.col("age").between(0, 130), F.lit("age out of range"))
        .when(F.col("friend_count").isNull(), F.lit("friend_count missing"))
        .when(F.col("friend_count") < 0, F.lit("friend_count negative"))
    )
    valid, _ = write_checked(df, reason, out)
    return valid


def sample_friends(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    Whether a row stays depends on a hash of the seed, its values and, among
    equal rows, its number, so the sample is the same however the input is split.
    """
    df = people(spark, data_dir)
    numbered = df.groupBy(*df.columns).count().withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))))
    steps = 1_000_000_007
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)), F.col("n")), F.lit(steps))
    return numbered.filter(drawn < fraction * steps).select(*df.columns)


def friends_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write people as JSON lines and read them back with the declared schema."""
    out = out_dir or scratch_path(spark, "friends_json")
    sinks.write_json_lines(people(spark, data_dir), out)
    return sinks.read_json_lines(spark, out, FRIENDS)


# Reference SQL (DuckDB dialect) stating what each people job returns.
AGE_21_OR_UNDER_SQL = "SELECT id, name, age, friend_count FROM friends WHERE age <= 21"
COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM friends GROUP BY age"
AGE_PLUS_TEN_SQL = "SELECT id, name, age, age + 10 AS age_plus_10 FROM friends"
MEAN_FRIENDS_BY_AGE_SQL = "SELECT age, avg(friend_count) AS mean_friends FROM friends GROUP BY age"
TOP_MEAN_FRIENDS_SQL = """
WITH m AS (SELECT age, round(avg(friend_count), 2) AS avg FROM friends GROUP BY age)
SELECT CAST(row_number() OVER (ORDER BY avg DESC NULLS LAST, age ASC NULLS LAST) AS INT) AS rank, age, avg
FROM m ORDER BY rank LIMIT 5
"""
POWER_ARRAYS_SQL = """
SELECT id, [CAST(friend_count AS BIGINT), CAST(friend_count AS BIGINT) * friend_count] AS powers FROM friends
"""
POWER_ROWS_SQL = """
SELECT id, 1 AS position, CAST(friend_count AS BIGINT) AS value FROM friends WHERE friend_count IS NOT NULL
UNION ALL
SELECT id, 2, CAST(friend_count AS BIGINT) * friend_count FROM friends WHERE friend_count IS NOT NULL
"""
NESTED_LISTS_SQL = """
SELECT id, 1 AS position, [CAST(friend_count AS BIGINT)] AS items FROM friends WHERE friend_count IS NOT NULL
UNION ALL
SELECT id, 2, [CAST(friend_count AS BIGINT), CAST(friend_count AS BIGINT) * friend_count]
FROM friends WHERE friend_count IS NOT NULL
"""
CUBE_TOTAL_SQL = "SELECT CAST(sum(CAST(friend_count AS BIGINT) ** 3) AS BIGINT) AS total FROM friends"
EXTREMES_SQL = """
WITH e AS (SELECT min(friend_count) AS lo, max(friend_count) AS hi FROM friends)
SELECT lo AS min_count,
       CASE WHEN lo IS NOT NULL THEN (SELECT count(*) FROM friends WHERE friend_count = lo) END AS n_min,
       hi AS max_count,
       CASE WHEN hi IS NOT NULL THEN (SELECT count(*) FROM friends WHERE friend_count = hi) END AS n_max
FROM e
"""
CLEAN_SQL = """
SELECT DISTINCT id, name, age, friend_count FROM friends
WHERE age BETWEEN 0 AND 130 AND friend_count >= 0
"""
ALL_PEOPLE_SQL = "SELECT id, name, age, friend_count FROM friends"


def people_from_lines(lines: DataFrame) -> DataFrame:
    """(id, name, age, friend_count) from plain lines, each field taken by its position.

    Lines are cut at every comma; there is no quoting.  The name is kept as it
    stands, empty when missing.  The other fields are whole numbers: anything
    else, or a number too large for its column, gives null.
    """
    fields = files.parse_fields(lines, [(i, name, "string") for i, name in enumerate(("id", "name", "age", "friend_count"))])

    def whole(name: str, kind: str) -> Column:
        digits = F.regexp_extract(name, r"^ *([+-]?[0-9]+) *$", 1)
        return digits.try_cast(kind).alias(name)

    return fields.select(
        whole("id", "bigint"), F.coalesce("name", F.lit("")).alias("name"), whole("age", "int"), whole("friend_count", "int")
    )


def people_from_text(spark: SparkSession, path: str) -> DataFrame:
    """People read from a text file of comma-separated lines without a header."""
    return people_from_lines(files.scan_text(spark, path))
