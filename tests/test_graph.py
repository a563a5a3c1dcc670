import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparklens.operators import graph


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def adjacency_of(spark, edges):
    rows = [(a, [b]) for a, b in edges]
    return spark.createDataFrame(rows, "id long, neighbors array<long>")


def test_degree_counts_tokens_not_spaces(spark):
    adj = graph.parse_adjacency(lines(spark, "1 2 3 ", "1 4", "5 ", "", "   "))
    deg = {r["id"]: r["conn_count"] for r in graph.node_degree(adj).collect()}
    assert deg == {1: 3, 5: 0}


def test_adjacency_keeps_order_and_repeats(spark):
    adj = graph.parse_adjacency(lines(spark, "  7  3 3  9 "))
    assert [tuple(r) for r in adj.collect()] == [(7, [3, 3, 9])]


def test_tied_extremes(spark):
    deg = spark.createDataFrame([(1, 3), (2, 3), (3, 1)], "id long, conn_count long")
    top = sorted(r["id"] for r in graph.with_degree_extreme(deg, "max").collect())
    low = sorted(r["id"] for r in graph.with_degree_extreme(deg, "min").collect())
    assert top == [1, 2] and low == [3]


def chain_edges(spark, n):
    return spark.createDataFrame([(i, i + 1) for i in range(n)], "src long, dst long")


def test_hop_limit_on_a_chain(spark):
    edges = chain_edges(spark, 11)
    res = graph.bfs(edges, 0, max_hops=10, target=10)
    assert res.target_distance == 10
    res = graph.bfs(edges, 0, max_hops=10, target=11)
    assert res.target_distance is None
    res = graph.bfs(edges, 5, max_hops=10, target=0)
    assert res.target_distance is None
    assert graph.bfs(edges, 3, max_hops=10, target=3).target_distance == 0


def test_search_stops_when_nothing_new(spark):
    res = graph.bfs(chain_edges(spark, 3), 0, max_hops=10)
    assert res.level_sizes == [1, 1, 1, 1]
    assert res.last_round == 3
    got = {r["id"]: r["distance"] for r in res.distances.collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3}


def brute_force(edges, source, max_hops):
    dist = {source: 0}
    frontier = [source]
    for d in range(1, max_hops + 1):
        nxt = []
        for a in frontier:
            for x, b in edges:
                if x == a and b not in dist:
                    dist[b] = d
                    nxt.append(b)
        frontier = nxt
    return dist


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40),
    st.integers(1, 4),
)
def test_bfs_equals_brute_force(spark, edges, max_hops):
    source = edges[0][0]
    df = spark.createDataFrame(sorted(set(edges)), "src long, dst long")
    res = graph.bfs(df, source, max_hops=max_hops)
    got = {r["id"]: r["distance"] for r in res.distances.collect()}
    assert got == brute_force(sorted(set(edges)), source, max_hops)


def test_bfs_unchanged_by_repartitioning(spark):
    rnd = random.Random(7)
    edges = sorted({(rnd.randrange(60), rnd.randrange(60)) for _ in range(200)})
    df = spark.createDataFrame(edges, "src long, dst long")
    a = {tuple(r) for r in graph.bfs(df, edges[0][0], 6).distances.collect()}
    b = {tuple(r) for r in graph.bfs(df.repartition(13), edges[0][0], 6).distances.collect()}
    assert a == b


def test_all_nodes_counts_heads_and_listed(spark):
    adj = graph.parse_adjacency(lines(spark, "1 2 3", "4"))
    assert sorted(r["id"] for r in graph.all_nodes(adj).collect()) == [1, 2, 3, 4]


def test_round_status_job(spark, tmp_path):
    from sparklens.plans import heroes

    folder = tmp_path / "g"
    folder.mkdir()
    lines(spark, "1 2 3 ", "2 4", "3 4", "4 5", "9 1").write.parquet(str(folder / "hero_graph.parquet"))
    status = heroes.bfs_round_status(spark, str(folder), source=1, target=5, max_hops=10)
    got = [tuple(r) for r in status.orderBy("round").collect()]
    # Nodes 1..5 and 9: distances 1:0, 2:1, 3:1, 4:2, 5:3; node 9 is never reached.
    assert got == [
        (0, 5, 1, 0, False),
        (1, 3, 2, 1, False),
        (2, 2, 1, 3, False),
        (3, 1, 1, 4, True),
    ]
    sep = heroes.degrees_of_separation(spark, str(folder), source=1, target=5).first()
    assert tuple(sep) == (1, 5, 3)
    assert tuple(heroes.degrees_of_separation(spark, str(folder), source=1, target=9).first()) == (1, 9, -1)
    with pytest.raises(ValueError):
        heroes.hero_bfs_distances(spark, str(folder), source=5)


def test_source_must_head_a_line(spark, sf001):
    from sparklens.plans import heroes

    with pytest.raises(ValueError, match="heads no line"):
        heroes.hero_bfs_distances(spark, sf001, source=-1)
    got = heroes.hero_reach_counts(spark, sf001, max_hops=3).orderBy("distance").collect()
    assert got[0].distance == 0 and got[0].n == 1 and len(got) <= 4


def test_pagerank_solves_its_equations(spark):
    # Node 4 has no link and node 5 is reached by none.
    links = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 1), (5, 4)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    scores = {r.id: r.score for r in graph.pagerank(nodes, spark.createDataFrame(links, "src long, dst long")).collect()}
    assert abs(sum(scores.values()) - 1) < 1e-9
    for node, score in scores.items():
        received = sum(scores[a] / sum(x == a for x, _ in links) for a, b in links if b == node)
        assert abs(score - (0.15 / 5 + 0.85 * (received + scores[4] / 5))) < 1e-3 * score


def test_links_leave_out_repeats_and_loops(spark):
    lines = spark.createDataFrame([("1 2 2 1",), ("1 2",), ("3",), ("",)], "value string")
    assert [tuple(r) for r in graph.directed_links(graph.parse_adjacency(lines)).collect()] == [(1, 2)]
