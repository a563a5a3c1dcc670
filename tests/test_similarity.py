import itertools
import math
import random

import pyarrow as pa
import pytest

SCHEMA = "user_id long, movie_id long, rating int"


def scores(df):
    return {(r[0], r[1]): (round(r["score"], 9), r["view_count"]) for r in df.collect()}


def brute(rows):
    """Pairs of one user's rows with movie0 < movie1, scored directly."""
    by_user = {}
    for u, m, r in rows:
        if r is not None:
            by_user.setdefault(u, []).append((m, r))
    acc = {}
    for items in by_user.values():
        for (m0, x), (m1, y) in itertools.permutations(items, 2):
            if m0 < m1:
                s = acc.setdefault((m0, m1), [0, 0, 0, 0])
                s[0] += x * y
                s[1] += x * x
                s[2] += y * y
                s[3] += 1
    out = {}
    for k, (xy, xx, yy, n) in acc.items():
        den = math.sqrt(xx) * math.sqrt(yy)
        out[k] = (round(xy / den if den else 0.0, 9), n)
    return out


def test_several_movies_at_once_equal_one_at_a_time(spark, sf001):
    from sparklens.plans import movies

    r, m = movies.ratings(spark, sf001), movies.movies(spark, sf001)
    both = movies.similar_movies_for(r, m, [50, 7], min_score=0.9, min_support=2)
    got = {(x.movie_id, x["rank"]): (x.other_id, round(x.score, 9), x.view_count, x.title) for x in both.collect()}
    want = {}
    for mid in (50, 7):
        for x in movies.similar_movies_for(r, m, [mid], min_score=0.9, min_support=2).collect():
            want[(mid, x["rank"])] = (x.other_id, round(x.score, 9), x.view_count, x.title)
    assert got == want and len(got) > 0
