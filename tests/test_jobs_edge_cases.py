"""Jobs on small tables the tests build, including odd rows."""

import os

import pytest

from sparklens.plans import access_logs, movies, people, weather
from sparklens.sources.tables import ACCESS_LOG, FRIENDS, MOVIES, RATINGS, WEATHER_READINGS


@pytest.fixture
def tables(spark, tmp_path):
    def put(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return put


def test_mean_with_a_null_count(spark, tables):
    d = tables("friends", FRIENDS, [(1, "a", 30, 10), (2, "b", 30, None), (3, None, None, None)])
    means = {r.age: r.mean_friends for r in people.mean_friends_by_age(spark, d).collect()}
    assert means == {30: 10.0, None: None}
    ratio = {r.age: (r.cnt, r.total, str(r.avg) if r.avg is not None else None)
             for r in people.top_ages_by_friend_ratio(spark, d).collect()}
    assert ratio == {30: (2, 10, "5.00"), None: (1, None, None)}
    top = [(r["rank"], r.age, r.avg) for r in people.top_ages_by_mean_friends(spark, d).collect()]
    assert top == [(1, 30, 10.0), (2, None, None)]


def test_extremes_and_cubes_on_empty_counts(spark, tables):
    d = tables("friends", FRIENDS, [(1, "a", 30, None)])
    assert tuple(people.friend_count_extremes(spark, d).first()) == (None, None, None, None)
    assert people.friend_count_cube_total(spark, d).first()[0] is None


def test_cube_total_is_exact(spark, tables):
    d = tables("friends", FRIENDS, [(1, "a", 30, 499), (1, "a", 30, 499), (2, "b", 1, 3)])
    assert people.friend_count_cube_total(spark, d).first()[0] == 2 * 499**3 + 27


def test_temperatures(spark, tables):
    rows = [("S1", 20200101, "TMIN", -100, None, None, None, None),
            ("S1", 20200102, "TMIN", 50, None, None, None, None),
            ("S1", 20200103, "TMAX", -200, None, None, None, None),
            ("S2", 20200101, " TMIN", -300, None, None, None, None),
            ("S3", 20200101, "TMIN", None, None, None, None, None)]
    d = tables("weather_readings", WEATHER_READINGS, rows)
    got = [tuple(r) for r in weather.station_min_temperature(spark, d).collect()]
    assert got == [("S1", -100, -10.0, 14.0), ("S3", None, None, None)]
    sub = {r.station: r.min_f for r in weather.station_min_temperature_substring(spark, d).collect()}
    assert sub == {"S1": 14.0, "S2": -22.0}
    ext = {r.station: (r.min_tmin, r.max_tmax, r.n_days) for r in weather.station_temperature_extremes(spark, d).collect()}
    assert ext == {"S1": (-100, -200, 3), "S2": (-300, None, 1)}


def test_lookups_default_and_drop(spark, tables):
    tables("movies", MOVIES, [(1, "One (1990)", None, None, ["A", "A", None]), (1, "One (1990)", None, None, ["A", "A", None])])
    d = tables("ratings", RATINGS, [(9, 1, 5, None), (9, 2, 3, None), (8, 2, None, None)])
    top = [(r["rank"], r.movie_id, r.title, r.n) for r in movies.most_rated_movies(spark, d).collect()]
    assert top == [(1, 2, "Unknown movie", 2), (2, 1, "One (1990)", 1)]
    genres = {r.genre: (r.n_ratings, r.mean_rating) for r in movies.genre_rating_summary(spark, d).collect()}
    assert genres == {"A": (1, 5.0), "(none)": (2, 3.0)}
    assert movies.movie_titles_for_ids(spark, d, ids=[]).count() == 0
    assert [tuple(r) for r in movies.movie_titles_for_ids(spark, d, ids=[1, 1, 3]).collect()] == [(1, "One (1990)")]
    co = {r.movie_id: (r.ratings, r.titles) for r in movies.movie_ratings_cogroup(spark, d).collect()}
    assert co == {1: ([5], ["One (1990)", "One (1990)"]), 2: ([3], [])}


def test_title_year(spark, tables):
    rows = [(1, "Venlum, The (1994)", None, None, []), (2, "No year", None, None, []),
            (3, "Odd (12345) ", None, None, []), (4, "Two (1990) (2001)  ", None, None, [])]
    d = tables("movies", MOVIES, rows)
    got = {r.movie_id: r.title_year for r in movies.movie_title_year_sql_udf(spark, d).collect()}
    assert got == {1: 1994, 2: None, 3: None, 4: 2001}


def test_latest_upsert_rules(spark, tables, tmp_path):
    import datetime as dt

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    rows = [(1, 1, 3, t1), (1, 1, 2, t2), (1, 1, 5, None),
            (2, 2, None, t1), (2, 2, 1, t1),
            (3, 3, 4, None)]
    d = tables("ratings", RATINGS, rows)
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in
           movies.ratings_latest_upsert(spark, d, target=str(tmp_path / "cur")).collect()}
    assert got == {(1, 1): (2, t2), (2, 2): (1, t1), (3, 3): (4, None)}


def test_late_lines(spark, tables):
    import datetime as dt

    arrive = dt.datetime(2025, 1, 1, 3, 0, 0)
    # Made-up log lines; the last one is deliberately broken.
    lines = ['1.2.3.4 - - [01/Jan/2025:01:59:59 +0000] "GET / HTTP/1.1" 200 1',
             '1.2.3.4 - - [01/Jan/2025:02:30:00 +0000] "GET / HTTP/1.1" 500 1',
             'junk']
    d = tables("access_log", ACCESS_LOG, [("f", arrive, v) for v in lines])
    assert tuple(access_logs.late_log_lines(spark, d).first()) == ("f", 2, 1, 3601)
    top = access_logs.top_hosts(spark, d).first()
    assert (top.host, top.n, top.errors, top.error_share) == ("1.2.3.4", 2, 1, 0.5)


def test_sample_is_repeatable_and_near_the_fraction(spark, tables):
    d = tables("friends", FRIENDS, [(i, "x", 20, 1) for i in range(4000)])
    a = people.sample_friends(spark, d, fraction=0.1, seed=3)
    b = people.sample_friends(spark, d, fraction=0.1, seed=3)
    n = a.count()
    assert sorted(a.collect()) == sorted(b.collect())
    assert abs(n - 400) < 4 * (4000 * 0.1 * 0.9) ** 0.5


def test_hero_name_parts(spark, tables):
    from sparklens.plans import heroes
    from sparklens.sources.tables import HERO_NAMES

    d = tables("hero_names", HERO_NAMES, [(1, "SPIDER-MAN/PETER PARKER "), (2, "THING"), (3, ""), (4, "ÉLAN  X")])
    got = {r.hero_id: tuple(r)[1:] for r in heroes.hero_name_parts(spark, d).collect()}
    assert got == {
        1: ("spider-man/peter parker ", "spider-man", "spider-man/peter", 3),
        2: ("thing", "thing", "thing", 1),
        3: ("", "", "", 1),
        4: ("élan  x", "élan  x", "élan", 3),
    }


def test_relational_helpers(spark):
    from pyspark.sql import functions as F

    from sparklens.operators import relational as R

    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (None, "q")], "k int, v string")
    assert sorted(R.intersect_rows(a, b).collect()) == [(1, "x")]
    assert sorted(tuple(r) for r in R.subtract_keys(a, b, ["k"]).collect()) == [(2, None)]
    assert R.cartesian(a, b).count() == 8
    assert R.filter_in(a, "k", []).count() == 0
    assert R.filter_in(a, "k", [1, 1], max_inline=0).count() == 2
    assert [tuple(r) for r in R.map_values(a.filter("k = 2"), "k", F.lit(5), "w").collect()] == [(2, 5)]
    grouped = {r.k: r.vs for r in R.group_values(a, "k", "v", "vs").collect()}
    assert grouped[1] == ["x", "x"]
    out = R.sql_over_views(spark, "SELECT count(*) AS n FROM t1 JOIN t2 USING (k)", t1=a, t2=b).first()
    assert out.n == 2


def test_parquet_export_replaces_without_deleting(spark, tables, tmp_path):
    import datetime as dt

    d = tables("ratings", RATINGS, [(1, 2, 3, dt.datetime(2025, 1, 1, 0, 0, 0, 123456)), (1, 2, None, None)])
    out = str(tmp_path / "export")
    first = movies.ratings_parquet_export(spark, d, out_dir=out)
    second = movies.ratings_parquet_export(spark, d, out_dir=out)
    assert sorted(first.collect(), key=str) == sorted(second.collect(), key=str)
    assert second.count() == 2
    assert sorted(os.listdir(out)) == ["v=1", "v=2"]


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    import datetime as dt

    from sparklens.operators.merge import bucket_versions, merge_latest

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    target = str(tmp_path / "cur")
    first = spark.createDataFrame([(u, m, 3, t0) for u in range(20) for m in range(5)], RATINGS)
    merge_latest(spark, first, target, ["user_id", "movie_id"], "rated_at", "rating", buckets=8)
    assert set(bucket_versions(spark, target).values()) == {1}
    change = spark.createDataFrame([(3, 1, 5, t1), (3, 1, 1, t0), (99, 9, 2, None)], RATINGS)
    out = merge_latest(spark, change, target, ["user_id", "movie_id"], "rated_at", "rating", buckets=8)
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in out.collect()}
    assert len(got) == 101 and got[(3, 1)] == (5, t1) and got[(99, 9)] == (2, None) and got[(4, 4)] == (3, t0)
    versions = bucket_versions(spark, target)
    assert 1 <= list(versions.values()).count(2) <= 2
    again = merge_latest(spark, change, target, ["user_id", "movie_id"], "rated_at", "rating", buckets=8)
    assert sorted(again.collect(), key=str) == sorted(out.collect(), key=str)


def test_filter_range_and_split_valid(spark):
    from pyspark.sql import functions as F

    from sparklens.operators.quality import split_valid
    from sparklens.operators.relational import filter_range

    df = spark.createDataFrame([(1, 13), (2, 19), (3, 20), (4, None)], "id int, age int")
    assert sorted(r.id for r in filter_range(df, "age", 13, 19).collect()) == [1, 2]
    valid, bad = split_valid(df, F.when(F.col("age").isNull(), F.lit("age missing")))
    assert valid.count() == 3 and [tuple(r) for r in bad.collect()] == [(4, None, "age missing")]


def test_a_failed_version_is_skipped(spark, tables, tmp_path):
    import datetime as dt

    d = tables("ratings", RATINGS, [(1, 2, 3, dt.datetime(2025, 1, 1))])
    out = tmp_path / "export"
    (out / "v=1").mkdir(parents=True)  # a write that died before committing
    df = movies.ratings_parquet_export(spark, d, out_dir=str(out))
    assert df.count() == 1 and sorted(os.listdir(out)) == ["v=1", "v=2"]
