"""Plan shapes: filters reach the scan, no Python outside the one SQL function,
no cartesian product outside the grid job, and top-k ends in a bounded sort."""

import pytest

from sparklens.plans import access_logs, books, movies, people, weather


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(people.teen_friend_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,13), LessThanOrEqual(age,19)]" in p
    assert "ReadSchema: struct<age:int>" in p
    p = plan(weather.station_min_temperature(spark, sf001))
    assert "EqualTo(kind,TMIN)" in p


@pytest.mark.parametrize(
    "job",
    [books.word_counts_unicode, books.word_counts_boundary, movies.movie_pair_similarity,
     access_logs.access_log_parsed, movies.most_rated_movies, weather.station_kind_grid],
)
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_cartesian_only_in_the_grid(spark, sf001):
    assert "CartesianProduct" not in plan(movies.movie_pair_similarity(spark, sf001))
    grid = plan(weather.station_kind_grid(spark, sf001))
    assert "BroadcastNestedLoopJoin" in grid or "CartesianProduct" in grid


def test_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in plan(movies.most_rated_movies(spark, sf001))
    assert "WindowGroupLimit" in plan(books.top_words_per_book(spark, sf001))


def test_year_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        p = plan(movies.ratings_new_in_2025(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(rated_at,2025-01-01" in p and "LessThan(rated_at,2026-01-01" in p


def test_day_count_needs_no_distinct_expansion(spark, sf001):
    p = plan(weather.station_temperature_extremes(spark, sf001))
    assert "Expand" not in p and "partial_min" in p


def test_pairing_is_an_equi_join(spark, sf001):
    p = plan(movies.movie_pair_similarity(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_neighbours_of_liked_movies_are_summed_before_any_shuffle(spark, sf001):
    p = plan(movies.user_item_recommendations(spark, sf001))
    assert "Exchange hashpartitioning" not in p[: p.index("Generate inline")]


def jobs_of(spark, run) -> int:
    spark.sparkContext.setJobGroup(f"count-{id(run)}", "")
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"count-{id(run)}"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("job", [movies.similar_movies, movies.most_rated_movies, movies.movie_pair_similarity])
def test_planning_runs_no_jobs(spark, sf001, job):
    assert jobs_of(spark, lambda: job(spark, sf001)) <= 1
    rated = plan(movies.similar_movies(spark, sf001))
    assert rated.count("Scan parquet") <= 4


def test_split_tables_are_written_without_caching(spark, sf001):
    # Factors of models fitted by other tests stay cached until they are collected.
    for earlier in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        earlier.unpersist()
    for job in (access_logs.access_log_parsed, people.friends_clean, weather.weather_quality_split):
        job(spark, sf001)
        assert not spark.sparkContext._jsc.sc().getPersistentRDDs().size()
