"""Jobs over movie ratings (user_id, movie_id, rating, rated_at) and movies
(movie_id, title, release_date, url, genres).

Popularity and summaries, title lookups that default to 'Unknown movie',
genre summaries, set operations between years, a keyed merge of the latest
rating, co-rating cosine similarity and ALS recommendations.

The rating table is skewed: one movie holds about a tenth of all rows and user
activity is uneven.  Aggregates therefore combine map-side, joins to movies
happen after aggregation where the result allows it, and the movies table is
broadcast only when its row count is proven small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklens.functions.scalar import utc_year, utc_year_range
from sparklens.functions.udfs import register_title_year
from sparklens.operators import ml
from sparklens.operators.merge import merge_latest, next_version, read_current
from sparklens.operators.ranking import top_k
from sparklens.operators.relational import (
    filter_in,
    flat_map_values,
    lookup_with_default,
    maybe_broadcast,
    one_per_key,
    subtract_keys,
    union_all,
)
from sparklens.operators.similarity import neighbour_similarity, pair_similarity
from sparklens.operators.skew import dimension_join
from sparklens.session import scratch_path
from sparklens.sources import files, sinks
from sparklens.sources.tables import RATINGS, read_table
from sparklens.streaming.sinks import replace_keys

UNKNOWN_MOVIE = "Unknown movie"

# Leading fields of a tab-separated rating line; the trailing time field is not read.
RATING_LINE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

# A pipe-separated movie line: id and title, further fields ignored.
MOVIE_LINE = T.StructType(
    [T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType())]
)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating table with its declared schema."""
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie table with its declared schema."""
    return read_table(spark, data_dir, "movies")


def ratings_from_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated rating lines read with declared leading columns."""
    return files.scan_csv(spark, path, RATING_LINE, sep="\t")


def titles_from_latin1(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated movie lines decoded as ISO-8859-1: (movie_id, title)."""
    return files.scan_csv(spark, path, MOVIE_LINE, sep="|", encoding="ISO-8859-1")


# ---------------------------------------------------------------- counts


def rating_histogram_of(df: DataFrame) -> DataFrame:
    """(rating, n) ordered by rating, the null rating last."""
    hist = df.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return hist.orderBy(F.col("rating").asc_nulls_last())


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rating rows carry each star value."""
    return rating_histogram_of(ratings(spark, data_dir))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS LAST
"""


def count_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rating rows, repeats and unreadable ratings included."""
    return ratings(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def most_rated_movies_of(rating_rows: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with most rating rows, named; titles are looked up only for those k."""
    counts = rating_rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    best = top_k(counts, [F.col("n").desc(), F.col("movie_id").asc()], k)
    named = lookup_with_default(
        best, titles, "movie_id", "title", UNKNOWN_MOVIE, small_left=True
    )
    return named.select("rank", "movie_id", "title", "n").orderBy("rank")


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k movies with most rating rows, named ('Unknown movie' when untitled)."""
    return most_rated_movies_of(ratings(spark, data_dir), movies(spark, data_dir), k)


MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
     t AS (SELECT DISTINCT movie_id, title FROM movies),
     best AS (SELECT movie_id, n, row_number() OVER (ORDER BY n DESC, movie_id) AS rank FROM c)
SELECT CAST(rank AS INT) AS rank, best.movie_id, coalesce(t.title, 'Unknown movie') AS title, n
FROM best LEFT JOIN t ON best.movie_id = t.movie_id
WHERE rank <= 10
ORDER BY rank
"""


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings, distinct raters, mean stars and title."""
    per_movie = ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    named = lookup_with_default(per_movie, movies(spark, data_dir), "movie_id", "title", UNKNOWN_MOVIE)
    return named.select("movie_id", "title", "n_ratings", "n_users", "mean_rating")


MOVIE_RATING_SUMMARY_SQL = """
WITH per_movie AS (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
         avg(rating) AS mean_rating
  FROM ratings GROUP BY movie_id
), t AS (SELECT DISTINCT movie_id, title FROM movies)
SELECT p.movie_id, coalesce(t.title, 'Unknown movie') AS title, n_ratings, n_users, mean_rating
FROM per_movie p LEFT JOIN t ON p.movie_id = t.movie_id
"""


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean stars per genre; a rating counts once for each distinct genre
    of its movie, and under '(none)' when the movie is unknown or has no genre.

    Ratings are first reduced to one row per movie (count, sum, non-null count),
    so the join to genres handles one row per movie instead of every rating.
    """
    per_movie = ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.count("rating").alias("c"),
    )
    genres = one_per_key(movies(spark, data_dir).select("movie_id", "genres"), "movie_id").select(
        "movie_id", F.explode(F.array_distinct(F.array_compact("genres"))).alias("genre")
    )
    joined = per_movie.join(maybe_broadcast(genres), "movie_id", "left")
    genre = F.coalesce(F.col("genre"), F.lit("(none)"))
    out = joined.groupBy(genre.alias("genre")).agg(
        F.sum("n").alias("n_ratings"), F.sum("s").alias("s"), F.sum("c").alias("c")
    )
    return out.select(
        "genre",
        "n_ratings",
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("mean_rating"),
    )


GENRE_RATING_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT movie_id, genres FROM movies),
     g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM m),
     g2 AS (SELECT * FROM g WHERE genre IS NOT NULL)
SELECT coalesce(g2.genre, '(none)') AS genre, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN g2 ON r.movie_id = g2.movie_id
GROUP BY 1
"""


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre of each movie, in list order."""
    m = one_per_key(movies(spark, data_dir).select("movie_id", "genres"), "movie_id")
    return flat_map_values(m, "movie_id", "genres", "genre")


def movie_title_year_sql_udf(spark: SparkSession, data_dir: str, view: str = "movie_titles") -> DataFrame:
    """Release year pulled from each title by a function registered for SQL."""
    movies(spark, data_dir).select("movie_id", "title").createOrReplaceTempView(view)
    fn = register_title_year(spark)
    return spark.sql(
        f"SELECT movie_id, title, {fn}(title) AS title_year "
        f"FROM (SELECT DISTINCT movie_id, title FROM {view})"
    )


def movie_titles_for_ids(
    spark: SparkSession, data_dir: str, ids: Sequence[int] = (50, 172, 133)
) -> DataFrame:
    """Titles of the given movie ids; ids without a title drop out, an empty list gives no rows."""
    m = movies(spark, data_dir).select("movie_id", "title")
    return filter_in(m, "movie_id", ids).dropDuplicates(["movie_id"])


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its title, null when the movie is unknown.

    Titles are broadcast when the movie table is proven small; otherwise the
    join salts the movies that hold a large share of the ratings.
    """
    titles = one_per_key(movies(spark, data_dir).select("movie_id", "title"), "movie_id")
    named = dimension_join(ratings(spark, data_dir), titles, "movie_id", "left")
    return named.select("user_id", "movie_id", "rating", "title")


RATINGS_WITH_TITLES_SQL = """
WITH t AS (SELECT DISTINCT movie_id, title FROM movies)
SELECT r.user_id, r.movie_id, r.rating, t.title
FROM ratings r LEFT JOIN t ON r.movie_id = t.movie_id
"""


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings right-joined onto movies: every movie kept, unrated ones once with nulls.

    Written as the matched pairs (a skew-safe inner join) plus the movies no
    rating names (an anti-join against the distinct rated ids), which equals
    the right outer join without streaming a hot movie's ratings through one task.
    """
    m = one_per_key(movies(spark, data_dir).select("movie_id", "title"), "movie_id")
    r = ratings(spark, data_dir).select("movie_id", "user_id", "rating")
    matched = dimension_join(r, m, "movie_id", "inner")
    rated = r.select("movie_id").distinct()
    unrated = m.join(rated, "movie_id", "left_anti").select(
        "movie_id", "title", F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("int").alias("rating")
    )
    return matched.select("movie_id", "title", "user_id", "rating").unionByName(unrated)


MOVIES_WITH_RATINGS_SQL = """
WITH t AS (SELECT DISTINCT movie_id, title FROM movies)
SELECT t.movie_id, t.title, r.user_id, r.rating
FROM ratings r RIGHT JOIN t ON r.movie_id = t.movie_id
"""


def user_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rated movie ids as one ascending list, repeats kept.

    Rows are first counted per (user, movie), so repeated and re-rated rows
    travel as one count, and each list is rebuilt from those counts.
    """
    per_pair = ratings(spark, data_dir).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("user_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("movie_id", "n"))),
                lambda x: F.array_repeat(x["movie_id"], x["n"].cast("int")),
            )
        ).alias("movie_ids"),
        F.sum("n").alias("n"),
    )


def movie_ratings_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie id on either side: its sorted ratings and its sorted titles.

    Ratings are first counted per (movie, star value), so a popular movie is
    shuffled as a handful of counts, and its list is rebuilt from them.
    """
    per_value = (
        ratings(spark, data_dir)
        .filter(F.col("rating").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rating_lists = per_value.groupBy("movie_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rating", "n"))),
                lambda x: F.array_repeat(x["rating"], x["n"].cast("int")),
            )
        ).alias("ratings")
    )
    title_lists = movies(spark, data_dir).groupBy("movie_id").agg(
        F.sort_array(F.collect_list("title")).alias("titles")
    )
    both = rating_lists.join(title_lists, "movie_id", "full")
    empty_int = F.array().cast("array<int>")
    empty_str = F.array().cast("array<string>")
    return both.select(
        "movie_id",
        F.coalesce(F.col("ratings"), empty_int).alias("ratings"),
        F.coalesce(F.col("titles"), empty_str).alias("titles"),
    )


# ---------------------------------------------------------------- time and sets


def rated_in(df: DataFrame, year: int) -> DataFrame:
    """Rows rated in calendar ``year`` (UTC); the range reaches the scan."""
    return df.filter(utc_year_range("rated_at", year))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users and mean stars per UTC calendar year."""
    r = ratings(spark, data_dir)
    return r.groupBy(utc_year("rated_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("users"),
        F.avg("rating").alias("mean_rating"),
    )


RATINGS_BY_YEAR_SQL = """
SELECT CAST(year(rated_at AT TIME ZONE 'UTC') AS INT) AS year, count(*) AS n,
       count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
FROM ratings GROUP BY 1
"""


def ratings_in_both_years(
    spark: SparkSession, data_dir: str, first: int = 2024, second: int = 2025
) -> DataFrame:
    """(user, movie) pairs rated in both years, each once."""
    r = ratings(spark, data_dir).select("user_id", "movie_id", "rated_at")
    a = rated_in(r, first).select("user_id", "movie_id")
    b = rated_in(r, second).select("user_id", "movie_id")
    return a.intersect(b)


RATINGS_IN_BOTH_YEARS_SQL = """
SELECT user_id, movie_id FROM ratings WHERE year(rated_at AT TIME ZONE 'UTC') = 2024
INTERSECT
SELECT user_id, movie_id FROM ratings WHERE year(rated_at AT TIME ZONE 'UTC') = 2025
"""


def ratings_new_in_2025(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Rows of ``year`` whose (user, movie) was not rated the year before; repeats kept."""
    r = ratings(spark, data_dir)
    return subtract_keys(rated_in(r, year), rated_in(r, year - 1), ["user_id", "movie_id"])


RATINGS_NEW_IN_2025_SQL = """
SELECT * FROM ratings r
WHERE year(r.rated_at AT TIME ZONE 'UTC') = 2025
  AND NOT EXISTS (SELECT 1 FROM ratings p
                  WHERE year(p.rated_at AT TIME ZONE 'UTC') = 2024
                    AND p.user_id = r.user_id AND p.movie_id = r.movie_id)
"""


def ratings_latest_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all ratings into an (initially empty) keyed table, twice; the second merge changes nothing.

    The table is bucketed by a hash of (user_id, movie_id); a merge rewrites
    only the buckets its change rows fall in.
    """
    out = target or scratch_path(spark, "ratings_current")
    changes = ratings(spark, data_dir)
    keys, time_col, value_col = ["user_id", "movie_id"], "rated_at", "rating"
    merge_latest(spark, changes, out, keys, time_col, value_col)
    return merge_latest(spark, changes, out, keys, time_col, value_col)


RATINGS_LATEST_UPSERT_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM ratings)
WHERE rn = 1
"""


def ratings_parquet_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ratings as a Parquet folder and read them back.

    Each export is a new version ``<out_dir>/v=<n>`` that replaces the earlier
    ones for readers (they take the newest complete version); earlier versions
    are left in place, so nothing already written is deleted.
    """
    out = out_dir or scratch_path(spark, "ratings_parquet")
    target = f"{out}/v={next_version(spark, out)}"
    sinks.write_parquet(ratings(spark, data_dir), target)
    return read_current(spark, out, RATINGS)


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (relative standard deviation ``rsd``)."""
    r = ratings(spark, data_dir)
    return r.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("raters"))


# ---------------------------------------------------------------- similarity


def movie_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine score and co-rating count of every co-rated movie pair."""
    pairs = pair_similarity(ratings(spark, data_dir))
    return pairs.select(
        F.col("item0").alias("movie0"), F.col("item1").alias("movie1"), "score", "view_count"
    )


MOVIE_PAIR_SIMILARITY_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
     p AS (SELECT a.movie_id AS movie0, b.movie_id AS movie1,
                  CAST(a.rating AS BIGINT) AS x, CAST(b.rating AS BIGINT) AS y
           FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id)
SELECT movie0, movie1,
       CASE WHEN sqrt(sum(x * x)) * sqrt(sum(y * y)) <> 0
            THEN sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))) ELSE 0 END AS score,
       count(*) AS view_count
FROM p GROUP BY movie0, movie1
"""


def rank_neighbours(scored: DataFrame, k: int) -> DataFrame:
    """Top k (by score, then support, then other id) per movie in ``movie_id``.

    The per-movie row_number filter is planned as a group limit, so each task
    keeps only its k best rows per movie before the final sort.
    """
    w = Window.partitionBy("movie_id").orderBy(
        F.col("score").desc(), F.col("view_count").desc(), F.col("other_id").asc()
    )
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def similar_movies_for(
    rating_rows: DataFrame,
    titles: DataFrame,
    movie_ids: Sequence[int],
    min_score: float = 0.97,
    min_support: int = 50,
    k: int = 10,
) -> DataFrame:
    """Best named neighbours of each given movie, above both (inclusive) thresholds.

    Only the given movies' raters are paired.
    """
    spark = rating_rows.sparkSession
    targets = spark.createDataFrame([(int(m),) for m in dict.fromkeys(movie_ids)], "movie_id long")
    scored = neighbour_similarity(rating_rows, targets)
    scored = scored.filter((F.col("score") >= min_score) & (F.col("view_count") >= min_support))
    scored = scored.select(F.col("target").alias("movie_id"), F.col("other").alias("other_id"), "score", "view_count")
    best = rank_neighbours(scored, k)
    named = lookup_with_default(
        best.withColumnRenamed("movie_id", "target_id").withColumnRenamed("other_id", "movie_id"),
        titles,
        "movie_id",
        "title",
        UNKNOWN_MOVIE,
        small_left=True,
    )
    return named.select(
        F.col("target_id").alias("movie_id"),
        "rank",
        F.col("movie_id").alias("other_id"),
        "title",
        "score",
        "view_count",
    )


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    movie_id: int = 50,
    min_score: float = 0.97,
    min_support: int = 50,
    k: int = 10,
) -> DataFrame:
    """The best named neighbours of one movie above the score and support thresholds."""
    out = similar_movies_for(
        ratings(spark, data_dir), movies(spark, data_dir), [movie_id], min_score, min_support, k
    )
    return out.select("rank", "other_id", "title", "score", "view_count").orderBy("rank")


def similar_movies_all(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.97,
    min_support: int = 50,
    k: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Every movie's k best neighbours above the thresholds, written as a table."""
    out = out_dir or scratch_path(spark, "similar_movies_all")
    good = pair_similarity(ratings(spark, data_dir), min_support=min_support).filter(F.col("score") >= min_score)
    both_ways = good.select(
        F.col("item0").alias("movie_id"), F.col("item1").alias("other_id"), "score", "view_count"
    ).unionByName(
        good.select(
            F.col("item1").alias("movie_id"), F.col("item0").alias("other_id"), "score", "view_count"
        )
    )
    table = rank_neighbours(both_ways, k).select("movie_id", "rank", "other_id", "score", "view_count")
    sinks.write_parquet(table, out)
    return spark.read.parquet(out)


def user_item_recommendations(
    spark: SparkSession,
    data_dir: str,
    min_rating: int = 4,
    min_score: float = 0.97,
    min_support: int = 50,
    k: int = 10,
    users: Sequence[int] | None = None,
) -> DataFrame:
    """The k unrated movies most similar to the movies that each user rated highly, named.

    A movie's score is the sum of its similarities to the liked movies.
    ``users`` selects whose rows are returned.
    """
    rows = ratings(spark, data_dir)
    chosen = rows if users is None else filter_in(rows, "user_id", list(users))
    best = similar_to_liked(rows, chosen, min_rating, min_score, min_support, k)
    named = lookup_with_default(best, movies(spark, data_dir), "movie_id", "title", UNKNOWN_MOVIE)
    return named.select("user_id", "rank", "movie_id", "title", "score")


def similar_to_liked(
    rows: DataFrame, chosen: DataFrame, min_rating: int = 4, min_score: float = 0.97, min_support: int = 50, k: int = 10
) -> DataFrame:
    """user_id, rank, movie_id and score of the movies most similar to those liked in ``chosen``.

    Similarity comes from all ``rows``.  Neighbour lists are written once, one
    row per movie.  Ratings are brought together by user before they meet the
    lists, so a user's many neighbours are summed where they arise.
    """
    pairs = pair_similarity(rows, min_support=min_support).filter(F.col("score") >= min_score)
    ways = [pairs.select(F.col(a).alias("movie_id"), F.struct(F.col(b).alias("other"), "score").alias("near"))
            for a, b in (("item0", "item1"), ("item1", "item0"))]
    path = scratch_path(rows.sparkSession, "movie_neighbours")
    sinks.write_parquet(ways[0].unionByName(ways[1]).groupBy("movie_id").agg(F.collect_list("near").alias("near")), path)
    neighbours = rows.sparkSession.read.schema("movie_id long, near array<struct<other: long, score: double>>").parquet(path)

    rated = chosen.groupBy("user_id", "movie_id").agg(F.max("rating").alias("best"))
    listed = dimension_join(rated.repartition("user_id"), neighbours, "movie_id")
    # A rated movie adds itself without a score, which tells it from the new ones.
    itself = F.array(F.struct(F.col("movie_id").alias("other"), F.lit(None).cast("double").alias("score")))
    liked = F.when(F.col("best") >= min_rating, F.col("near"))
    near = listed.select("user_id", F.inline(F.concat(itself, F.coalesce(liked, F.array().cast(neighbours.schema["near"].dataType)))))
    summed = near.groupBy("user_id", F.col("other").alias("movie_id")).agg(
        F.round(F.sum("score"), 6).alias("score"), F.bool_or(F.col("score").isNull()).alias("rated")
    )
    new = summed.filter("not rated")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    best = new.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return best.select("user_id", "rank", "movie_id", "score")


# ---------------------------------------------------------------- ALS


def _recommend(
    rating_rows: DataFrame, users: DataFrame, k: int, seed: int
) -> tuple[DataFrame, ml.DenseRatings]:
    dense = ml.DenseRatings(rating_rows, "user_id", "movie_id", "rating")
    model = ml.fit_als(dense.table, seed=seed)
    wanted = users.join(dense.users, "user_id").select("u")
    recs = model.recommendForUserSubset(wanted, k)
    return dense.recommendations(recs), dense


def als_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    user_ids: Sequence[int] = (1, 2, 3),
    k: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Ten best movies for each listed user from an ALS fit of all known ratings, named."""
    users = spark.createDataFrame([(int(u),) for u in dict.fromkeys(user_ids)], "user_id long")
    recs, _ = _recommend(ratings(spark, data_dir), users, k, seed)
    named = lookup_with_default(recs, movies(spark, data_dir), "movie_id", "title", UNKNOWN_MOVIE, small_left=True)
    return named.select("user_id", "rank", "movie_id", "title", "score")


# The new user's ratings: movie 50 and movie 172 get five stars, movie 133 one star.
NEW_USER_ID = 99999
NEW_USER_RATINGS = [(50, 5), (172, 5), (133, 1)]


def als_new_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    new_user_id: int = NEW_USER_ID,
    new_ratings: Sequence[tuple[int, int]] = tuple(NEW_USER_RATINGS),
    k: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Append a new user's (movie, rating) pairs, refit ALS and recommend to that user."""
    r = ratings(spark, data_dir)
    if r.filter(F.col("user_id") == new_user_id).limit(1).count() > 0:
        raise ValueError(f"user {new_user_id} already has ratings")
    extra = files.inline_table(
        spark,
        [(int(new_user_id), int(m), int(v), None) for m, v in new_ratings],
        RATINGS,
    )
    users = spark.createDataFrame([(int(new_user_id),)], "user_id long")
    recs, _ = _recommend(union_all(r, extra), users, k, seed)
    named = lookup_with_default(recs, movies(spark, data_dir), "movie_id", "title", UNKNOWN_MOVIE, small_left=True)
    return named.select("user_id", "rank", "movie_id", "title", "score")


def als_top10_all_users(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Ten recommendations for every user from one ALS fit, written as a table."""
    out = out_dir or scratch_path(spark, "als_top10")
    dense = ml.DenseRatings(ratings(spark, data_dir), "user_id", "movie_id", "rating")
    model = ml.fit_als(dense.table, seed=seed)
    table = dense.recommendations(ml.best_items(model, k))
    sinks.write_parquet(table, out)
    return spark.read.parquet(out)


def rating_model_selection(
    spark: SparkSession, data_dir: str, regularisations: Sequence[float] = (0.01, 0.05, 0.1, 0.2), seed: int = 42
) -> DataFrame:
    """Errors of the factorisation under several regularisations, and of the best one on unused ratings.

    All rows of one user and movie fall into the same part by a hash of the two:
    eight tenths train, a tenth chooses, a tenth measures.  Only rows whose user
    and movie were trained on are measured.
    """
    part = F.pmod(F.xxhash64("user_id", "movie_id", F.lit(seed)), F.lit(10))
    known = ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    dense = ml.DenseRatings(known.filter(part < 8), "user_id", "movie_id", "rating")
    train = dense.table.persist()
    held = known.filter(part >= 8).withColumn("test", part == 9)
    held = dimension_join(dimension_join(held, dense.users, "user_id", "inner"), dense.items, "movie_id", "inner")
    held = held.select("u", "i", "rating", "test").persist()
    mean = train.agg(F.avg("rating")).first()[0]

    def error(rows: DataFrame, guess: Column) -> float | None:
        return rows.agg(F.sqrt(F.avg((F.col("rating") - guess) ** 2))).first()[0]

    models = {reg: ml.fit_als(train, reg=reg, seed=seed) for reg in sorted(regularisations)}
    errors = {reg: error(m.transform(held.filter("not test")), F.col("prediction")) for reg, m in models.items()}
    best = min(errors, key=lambda reg: (errors[reg] is None, errors[reg], reg))
    tested = error(models[best].transform(held.filter("test")), F.col("prediction"))
    baseline = error(held.filter("test"), F.lit(mean))
    for table in (train, held):
        table.unpersist()
    found = [(float(reg), e, reg == best, tested if reg == best else None, baseline) for reg, e in errors.items()]
    schema = "regularisation double, validation_rmse double, chosen boolean, test_rmse double, baseline_rmse double"
    return files.inline_table(spark, found, schema)


# Reference SQL (DuckDB dialect) for further movie jobs.
MOVIE_GENRE_ROWS_SQL = """
SELECT movie_id, unnest(genres) AS genre FROM (SELECT DISTINCT movie_id, genres FROM movies)
"""
TITLE_YEAR_SQL = r"""
SELECT DISTINCT movie_id, title,
       CAST(nullif(regexp_extract(trim(title, ' '), '\(([0-9]{4})\)$', 1), '') AS INT) AS title_year
FROM movies
"""
TITLES_FOR_IDS_SQL = "SELECT DISTINCT movie_id, title FROM movies WHERE movie_id IN (50, 172, 133)"
USER_RATED_MOVIES_SQL = """
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS n FROM ratings GROUP BY user_id
"""
RATINGS_COGROUP_SQL = """
WITH r AS (SELECT movie_id, list(rating ORDER BY rating) FILTER (WHERE rating IS NOT NULL) AS ratings
           FROM ratings GROUP BY movie_id),
     t AS (SELECT movie_id, list(title ORDER BY title) AS titles FROM movies GROUP BY movie_id)
SELECT coalesce(r.movie_id, t.movie_id) AS movie_id,
       coalesce(r.ratings, CAST([] AS INT[])) AS ratings,
       coalesce(t.titles, CAST([] AS VARCHAR[])) AS titles
FROM r FULL JOIN t ON r.movie_id = t.movie_id
"""
COUNT_RATINGS_SQL = "SELECT count(*) AS n FROM ratings"
ALL_RATINGS_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings"
SIMILAR_MOVIES_SQL = (
    "WITH pairs AS (" + MOVIE_PAIR_SIMILARITY_SQL + "), "
    "c AS (SELECT CASE WHEN movie0 = {movie_id} THEN movie1 ELSE movie0 END AS other_id, score, view_count "
    "      FROM pairs WHERE (movie0 = {movie_id} OR movie1 = {movie_id}) "
    "      AND score >= {min_score} AND view_count >= {min_support}), "
    "r AS (SELECT row_number() OVER (ORDER BY score DESC, view_count DESC, other_id) AS rank, * FROM c) "
    "SELECT CAST(rank AS INT) AS rank, other_id, coalesce(t.title, 'Unknown movie') AS title, score, view_count "
    "FROM r LEFT JOIN (SELECT DISTINCT movie_id, title FROM movies) t ON t.movie_id = r.other_id "
    "WHERE rank <= 10"
)
SIMILAR_MOVIES_ALL_SQL = (
    "WITH pairs AS (" + MOVIE_PAIR_SIMILARITY_SQL + "), "
    "g AS (SELECT * FROM pairs WHERE score >= 0.97 AND view_count >= 50), "
    "b AS (SELECT movie0 AS movie_id, movie1 AS other_id, score, view_count FROM g "
    "      UNION ALL SELECT movie1, movie0, score, view_count FROM g), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, view_count DESC, other_id) AS rank FROM b) "
    "SELECT movie_id, CAST(rank AS INT) AS rank, other_id, score, view_count FROM r WHERE rank <= 10"
)
USER_ITEM_RECOMMENDATIONS_SQL = (
    "WITH pairs AS (" + MOVIE_PAIR_SIMILARITY_SQL + "), "
    "g AS (SELECT * FROM pairs WHERE score >= 0.97 AND view_count >= 50), "
    "b AS (SELECT movie0 AS liked, movie1 AS movie_id, score FROM g UNION ALL SELECT movie1, movie0, score FROM g), "
    "l AS (SELECT DISTINCT user_id, movie_id AS liked FROM ratings WHERE rating >= 4), "
    "s AS (SELECT user_id, movie_id, round(sum(score), 6) AS score FROM l JOIN b USING (liked) "
    "      WHERE (user_id, movie_id) NOT IN (SELECT (user_id, movie_id) FROM ratings) GROUP BY user_id, movie_id), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM s) "
    "SELECT user_id, CAST(rank AS INT) AS rank, movie_id, coalesce(title, 'Unknown movie') AS title, score "
    "FROM r LEFT JOIN (SELECT DISTINCT movie_id, title FROM movies) USING (movie_id) WHERE rank <= 10"
)


def genre_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by genre and year with subtotals for each genre, each year and everything.

    Ratings are counted per movie and year before genres come in.  Each of these
    rows goes under every genre of its movie and once under none, so that totals
    over all genres count a rating once; all levels are then summed in one pass.
    """
    per_movie = ratings(spark, data_dir).groupBy("movie_id", utc_year("rated_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"), F.count("rating").alias("rated")
    )
    genres = one_per_key(movies(spark, data_dir).select("movie_id", "genres"), "movie_id")
    known = F.coalesce(F.array_distinct(F.array_compact("genres")), F.array().cast("array<string>"))
    listed = F.when(F.size(known) > 0, known).otherwise(F.array(F.lit("(none)")))
    rows = per_movie.join(genres, "movie_id", "left").select(
        "year", "n", "stars", "rated", F.explode(F.concat(listed, F.array(F.lit(None)))).alias("genre")
    )
    summed = rows.groupingSets([["genre", "year"], ["genre"]], "genre", "year").agg(
        F.grouping("year").alias("every_year"), F.sum("n").alias("n_ratings"), F.sum("stars").alias("stars"), F.sum("rated").alias("rated")
    )
    one_genre, one_year = F.col("genre").isNotNull(), F.col("every_year") == 0
    level = F.when(one_genre & one_year, "genre_year").when(one_genre, "genre").when(one_year, "year").otherwise("all")
    mean = F.when(F.col("rated") > 0, F.col("stars") / F.col("rated"))
    return summed.select(level.alias("level"), "genre", "year", "n_ratings", mean.alias("mean_rating"))


GENRE_YEAR_REPORT_SQL = """
WITH m AS (SELECT DISTINCT movie_id, genres FROM movies),
     g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM m),
     r AS (SELECT movie_id, rating, CAST(year(rated_at AT TIME ZONE 'UTC') AS INT) AS year FROM ratings),
     j AS (SELECT coalesce(genre, '(none)') AS genre, year, rating
           FROM r LEFT JOIN (SELECT * FROM g WHERE genre IS NOT NULL) g ON r.movie_id = g.movie_id)
SELECT 'genre_year' AS level, genre, year, count(*) AS n_ratings, avg(rating) AS mean_rating FROM j GROUP BY genre, year
UNION ALL SELECT 'genre', genre, NULL, count(*), avg(rating) FROM j GROUP BY genre
UNION ALL SELECT 'year', NULL, year, count(*), avg(rating) FROM r GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, count(*), avg(rating) FROM r HAVING count(*) > 0
"""


def _add_counts(a: Column, b: Column) -> Column:
    return F.map_zip_with(a, b, lambda star, n, m: F.coalesce(n, F.lit(0)) + F.coalesce(m, F.lit(0)))


def user_star_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user and year with ratings, how often each star value was given up to the end of that year.

    The counts of a year are a map, and a user's maps are added up from year to year.
    """
    dated = ratings(spark, data_dir).filter("rating is not null and rated_at is not null")
    counts = dated.groupBy("user_id", utc_year("rated_at").alias("year"), "rating").agg(F.count(F.lit(1)).alias("n"))
    yearly = counts.groupBy("user_id", "year").agg(F.map_from_entries(F.collect_list(F.struct("rating", "n"))).alias("given"))
    so_far = Window.partitionBy("user_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.create_map().cast("map<int,bigint>")
    stars = F.aggregate(F.collect_list("given").over(so_far), none, _add_counts)
    total = F.aggregate(F.map_values("stars"), F.lit(0).cast("long"), lambda a, b: a + b)
    return yearly.select("user_id", "year", stars.alias("stars")).withColumn("ratings", total)


# Each map as a sorted list of pairs, so that the order of its entries does not matter.
USER_STAR_PROFILE_SQL = """
WITH r AS (SELECT user_id, rating, CAST(year(rated_at AT TIME ZONE 'UTC') AS INT) AS year
           FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL),
     y AS (SELECT DISTINCT user_id, year FROM r),
     c AS (SELECT y.user_id, y.year, r.rating, count(*) AS n
           FROM y JOIN r ON r.user_id = y.user_id AND r.year <= y.year GROUP BY ALL)
SELECT user_id, year, map_from_entries(list((rating, n) ORDER BY rating)) AS stars, CAST(sum(n) AS BIGINT) AS ratings
FROM c GROUP BY user_id, year
"""


RATING_KEYS = ["user_id", "movie_id"]


def add_to_rating_history(batch: DataFrame, folder: str) -> DataFrame:
    """Take a batch of ratings into the history table under ``folder`` and return the history.

    The history has one row for each period in which a user's rating of a movie
    held: user_id, movie_id, rating, valid_from and valid_to, null if it still
    holds.  Ratings may come late and in any order.  The table also keeps when a
    value was given again (``confirmed``), because a late rating may split the
    period.  Only buckets with a user and movie of the batch are rewritten.
    """
    given = batch.filter("rating is not null and rated_at is not null").select(*RATING_KEYS, "rating", "rated_at")

    def extend(earlier: DataFrame) -> DataFrame:
        before = earlier.select(*RATING_KEYS, "rating", F.explode("confirmed").alias("rated_at"))
        return rating_periods(given.unionByName(before))

    start = rating_periods(given)
    current = replace_keys(folder, RATING_KEYS, start, extend)
    return current.select(*RATING_KEYS, "rating", "valid_from", "valid_to")


def rating_periods(given: DataFrame) -> DataFrame:
    """The periods of all ratings given; of several at one instant the highest counts."""
    at_once = given.groupBy(*RATING_KEYS, "rated_at").agg(F.max("rating").alias("rating"))
    in_order = Window.partitionBy(*RATING_KEYS).orderBy("rated_at")
    changed = F.lag("rating").over(in_order).eqNullSafe(F.col("rating"))
    marked = at_once.withColumn("begins", F.when(~changed, F.col("rated_at")))
    begun = F.last("begins", ignorenulls=True).over(in_order)
    periods = marked.withColumn("valid_from", begun).groupBy(*RATING_KEYS, "rating", "valid_from").agg(F.sort_array(F.collect_list("rated_at")).alias("confirmed"))
    following = Window.partitionBy(*RATING_KEYS).orderBy("valid_from")
    return periods.withColumn("valid_to", F.lead("valid_from").over(following))


RATING_HISTORY_SQL = """
WITH t AS (SELECT user_id, movie_id, rated_at, max(rating) AS rating FROM ratings
           WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL),
     c AS (SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) AS before FROM t)
SELECT user_id, movie_id, rating, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) AS valid_to
FROM c WHERE before IS DISTINCT FROM rating
"""
