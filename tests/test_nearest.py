"""The search for the nearest earlier places equals a comparison of all pairs."""

import math
import random

import pyarrow as pa

from sparklens.operators.nearest import EARTH_RADIUS_M, _nearest_at_once, nearest_earlier

SCHEMA = "id long, day double, latitude double, longitude double, price double"


def metres(a, b):
    (la0, lo0), (la1, lo1) = ((math.radians(x) for x in place[2:4]) for place in (a, b))
    half = math.sin((la1 - la0) / 2) ** 2 + math.cos(la0) * math.cos(la1) * math.sin((lo1 - lo0) / 2) ** 2
    return math.floor(2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(half))) + 0.5)


def by_all_pairs(rows, k):
    wanted = set()
    for row in rows:
        if None in row[:4]:
            continue
        earlier = [r for r in rows if None not in r[:4] and r[1] < row[1]]
        near = sorted((metres(row, r), -r[1], r[0], r[4]) for r in earlier)[:k]
        wanted |= {(row[0], i + 1, n[0], n[3]) for i, n in enumerate(near)}
    return wanted


def found(spark, rows, k):
    df = spark.createDataFrame(rows, SCHEMA)
    return {tuple(r) for r in nearest_earlier(df, df, k, "id", "day", "price").collect()}


def test_places_all_over_the_earth(spark):
    draw = random.Random(7)
    towns = [(0.0, 179.9999), (0.0, -179.9999), (89.9999, 10.0), (-89.9999, 0.0), (48.1, 11.5)]
    rows = []
    for i in range(300):
        lat, lon = draw.choice(towns)
        if i % 10 == 0:
            lat, lon = draw.uniform(-90, 90), draw.uniform(-180, 180)
        elif i % 3:
            lat, lon = max(-90.0, min(90.0, lat + draw.gauss(0, 0.01))), lon + draw.gauss(0, 0.01)
        rows.append((i, float(draw.randrange(40)), lat, lon, float(i)))
    for k in (1, 4):
        assert found(spark, rows, k) == by_all_pairs(rows, k)


def test_ties_missing_values_and_few_places(spark):
    rows = [
        (1, 1.0, 10.0, 10.0, 5.0),
        (2, 1.0, 10.0, 10.0, 6.0),
        (3, 2.0, 10.0, 10.0, 7.0),
        (4, 3.0, 10.0, 10.0, 8.0),
        (5, None, 10.0, 10.0, 1.0),
        (6, 2.0, None, 10.0, 1.0),
        (7, 0.0, -10.0, -170.0, 9.0),
    ]
    assert found(spark, rows, 2) == by_all_pairs(rows, 2)
    assert {r for r in found(spark, rows, 3) if r[0] == 4} == {(4, 1, 0, 7.0), (4, 2, 0, 5.0), (4, 3, 0, 6.0)}
    assert found(spark, rows[:1], 3) == set() == found(spark, [], 3)


def test_far_places_leave_before_they_are_sorted(spark):
    rows = [(i, float(i % 3), 10 + i * 1e-5, 10.0, 1.0) for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    plan = nearest_earlier(df, df, 2, "id", "day", "price")._jdf.queryExecution().sparkPlan().toString()
    assert "MapInArrow" in plan
    columns = {"_key": [7, 5, 7, 7, 5], "metres": [3, 1, 2, 2, 9], "_time1": [1.0, 1.0, 1.0, 2.0, 1.0], "_key1": [1, 2, 3, 4, 5]}
    (kept,) = _nearest_at_once(iter([pa.RecordBatch.from_pydict(columns)]), 2)
    assert sorted(zip(*kept.select(["_key", "_key1"]).to_pydict().values())) == [(5, 2), (5, 5), (7, 3), (7, 4)]
