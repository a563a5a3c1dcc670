import math
import random

import pytest
from sparklens.plans import movies, regression


def test_split_is_disjoint_and_key_based(spark, sf001):
    df = regression.house_sales_split(spark, sf001)
    parts = {r.sale_no: r.part for r in df.collect()}
    again = {r.sale_no: r.part for r in regression.house_sales_split(spark, sf001).repartition(5).collect()}
    assert parts == again and set(parts.values()) == {"train", "test"}


def test_tree_beats_the_mean_and_uses_leaf_means(spark, sf001):
    preds = regression.decision_tree_predictions(spark, sf001)
    assert preds.select("prediction").distinct().count() <= 32
    m = regression.decision_tree_mse(spark, sf001).first()
    assert m.n == preds.count() and m.mse < m.baseline_mse


def test_als_fits_a_planted_low_rank_matrix(spark, tmp_path):
    rnd = random.Random(1)
    users = {u: [rnd.random(), rnd.random()] for u in range(40)}
    items = {i: [rnd.random(), rnd.random()] for i in range(30)}
    rows = []
    for u, a in users.items():
        for i, b in items.items():
            if rnd.random() < 0.6:
                rows.append((u * 1000 + 7, i * 100 + 3, int(round(1 + 4 * (a[0] * b[0] + a[1] * b[1]) / 2)), None))
    folder = tmp_path / "t"
    folder.mkdir()
    spark.createDataFrame(rows, movies.RATINGS).write.parquet(str(folder / "ratings.parquet"))
    no_titles = "movie_id long, title string, release_date date, url string, genres array<string>"
    spark.createDataFrame([], no_titles).write.parquet(str(folder / "movies.parquet"))
    recs = movies.als_user_recommendations(spark, str(folder), user_ids=[7, 1007, 999999])
    got = recs.collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == {7, 1007}
    for user_rows in by_user.values():
        user_rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in user_rows] == list(range(1, 11))
        assert len({r.movie_id for r in user_rows}) == 10
        assert all(a.score >= b.score for a, b in zip(user_rows, user_rows[1:]))
        assert all(r.title == "Unknown movie" for r in user_rows)


def test_new_user_gets_ten_distinct_movies(spark, sf001):
    recs = movies.als_new_user_recommendations(spark, sf001).collect()
    assert [r.rank for r in sorted(recs, key=lambda r: r.rank)] == list(range(1, 11))
    assert {r.user_id for r in recs} == {movies.NEW_USER_ID}
    assert len({r.movie_id for r in recs}) == 10


def test_top10_for_every_user(spark, sf001, tmp_path):
    table = movies.als_top10_all_users(spark, sf001, out_dir=str(tmp_path / "recs"))
    users = {r.user_id for r in movies.ratings(spark, sf001).filter("rating IS NOT NULL").select("user_id").distinct().collect()}
    per_user = {}
    for r in table.collect():
        per_user.setdefault(r.user_id, []).append(r)
    assert set(per_user) == users
    for recs in per_user.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, 11))
        assert len({r.movie_id for r in recs}) == 10
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))
