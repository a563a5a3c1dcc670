"""Each job over the sf0.01 and odd tables equals its reference SQL run by DuckDB."""

import pytest

from sparklens.plans import  heroes, movies
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("source", [1, 2])
def test_bfs_matches_recursive_sql(spark, scale, source):
    path, con = scale
    got = heroes.hero_bfs_distances(spark, path, source=source, max_hops=10)
    assert_same_rows(got, con, heroes.BFS_DISTANCES_SQL.format(source=source, max_hops=10))


def test_separation_and_round_status_from_sql_distances(spark, scale):
    path, con = scale
    dist = dict(con.execute(heroes.BFS_DISTANCES_SQL.format(source=1, max_hops=10)).fetchall())
    nodes = con.execute(
        "WITH a AS (" + heroes.ADJACENCY_SQL + ") "
        "SELECT count(DISTINCT id) FROM (SELECT id FROM a UNION ALL SELECT unnest(neighbors) FROM a)"
    ).fetchone()[0]
    target = max(dist, key=lambda k: (dist[k], k))
    sep = heroes.degrees_of_separation(spark, path, source=1, target=target).first()
    assert sep.distance == dist[target]
    last = dist[target]
    rows = [tuple(r) for r in heroes.bfs_round_status(spark, path, source=1, target=target).orderBy("round").collect()]
    want = []
    for r in range(last + 1):
        processed = sum(1 for d in dist.values() if d < r)
        discovered = sum(1 for d in dist.values() if d == r)
        want.append((r, nodes - processed - discovered, discovered, processed, r >= last))
    assert rows == want
