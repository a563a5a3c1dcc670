"""Tables that take in rows batch by batch, and matching by time, against plain versions on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sparklens.operators.graph import linked_neighbours
from sparklens.operators.temporal import with_next
from sparklens.plans import movies
from tests.helpers import rows

START = dt.datetime(2025, 1, 1)


def test_history_is_the_same_in_any_order_of_batches(spark, workdir):
    rng = random.Random(1)
    given = [(rng.randint(1, 3), rng.randint(1, 2), rng.choice([1, 2, 2, 3, None]), rng.choice([None, *[START + dt.timedelta(days=d) for d in range(12)]])) for _ in range(120)]
    df = spark.createDataFrame(given, "user_id long, movie_id long, rating int, rated_at timestamp").cache()
    whole = rows(movies.add_to_rating_history(df, f"{workdir}/whole").toPandas())
    for part in (2, 0, 1):
        found = movies.add_to_rating_history(df.filter(F.coalesce(F.dayofmonth("rated_at"), F.lit(0)) % 3 == part), f"{workdir}/parts")
    assert rows(found.toPandas()) == whole
    by_key = {}
    for user, movie, rating, at in given:
        if rating is not None and at is not None:
            days = by_key.setdefault((user, movie), {})
            days[at] = max(days.get(at, 0), rating)
    wanted = []
    for key, days in by_key.items():
        changes = [(at, r) for n, (at, r) in enumerate(sorted(days.items())) if n == 0 or sorted(days.items())[n - 1][1] != r]
        ends = [at for at, _ in changes[1:]] + [None]
        wanted += [(*key, r, at, end) for (at, r), end in zip(changes, ends)]
    assert len(whole) == len(wanted) and {w[:3] for w in wanted} == {w[:3] for w in whole}
    assert sorted(str(w[3]) for w in wanted) == sorted(str(w[3]) for w in whole)


def test_next_event_within_a_span(spark):
    rng = random.Random(2)
    events = [(i, rng.choice("ab"), rng.choice("xy"), rng.randint(-500, 900)) for i in range(300)]
    found = with_next(spark.createDataFrame(events, "id long, host string, path string, at long"), "at", 20, {"same": ["host", "path"], "any": ["host"]})
    assert found.count() == 300
    for r in found.collect():
        later = [(p, t) for _, h, p, t in events if h == r.host and r["at"] < t <= r["at"] + 20]
        assert r["any"] == min((t for _, t in later), default=None)
        assert r["same"] == min((t for p, t in later if p == r.path), default=None)


def test_pairs_of_neighbours_that_are_linked(spark):
    rng = random.Random(5)
    edges = [(0, i) for i in range(1, 40)] + [(rng.randint(0, 39), rng.randint(0, 39)) for _ in range(150)]
    near = {i: {b for a, b in [*edges, *[(b, a) for a, b in edges]] if a == i != b} for i in range(40)}
    found = linked_neighbours(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == 40
    for r in found:
        assert r.partners == len(near[r.id])
        assert r.linked_pairs == sum(1 for a in near[r.id] for b in near[r.id] if a < b and b in near[a])
