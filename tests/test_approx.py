"""Approximate distinct counts stay within their stated error of the exact counts."""

from pyspark.sql import functions as F

from sparklens.plans import access_logs, movies


def within(est, exact):
    errs = [abs(est[k] - v) / v for k, v in exact.items() if v]
    assert set(est) == set(exact)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_distinct_raters_per_movie(spark, sf001):
    est = {r.movie_id: r.raters for r in movies.approx_distinct_raters_per_movie(spark, sf001).collect()}
    r = movies.ratings(spark, sf001)
    exact = {x.movie_id: x.n for x in r.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    within(est, exact)


def test_distinct_hosts_per_status(spark, sf001):
    est = {r.status: r.hosts for r in access_logs.approx_distinct_hosts_per_status(spark, sf001).collect()}
    hs = access_logs.access_log_host_status(spark, sf001)
    exact = {x.status: x.n for x in hs.groupBy("status").agg(F.count_distinct("host").alias("n")).collect()}
    within(est, exact)
