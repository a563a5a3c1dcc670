"""Graph operators over co-appearance lines: parsing, degrees and breadth-first search.

The search never moves the edge table: the frontier (whose size is counted
every round anyway) is broadcast into a scan of the edges while it is small,
and joined by shuffle otherwise.  Each round's newly reached nodes are
checkpointed to the shared checkpoint folder as one level; the visited set is
the union of the levels, so nothing is rewritten per round, every plan reads
at most ``max_hops`` checkpointed levels, and a lost executor does not replay
earlier rounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklens.session import ensure_checkpoint_dir

# Frontiers and visited sets up to this many nodes are broadcast into the join.
BROADCAST_NODES = 5_000_000


def parse_adjacency(lines: DataFrame, value: str = "value") -> DataFrame:
    """(id, neighbors): split each line on runs of spaces; the first id heads the line.

    Lines without a token give no row; a line holding only its id gives an
    empty list; repeats are kept.
    """
    trimmed = F.trim(F.col(value))
    tokens = F.split(trimmed, " +", -1)
    return lines.filter(trimmed != "").select(
        F.get(tokens, 0).try_cast("bigint").alias("id"),
        F.transform(
            F.slice(tokens, 2, F.size(tokens) - 1), lambda t: t.try_cast("bigint")
        ).alias("neighbors"),
    )


def node_degree(adjacency: DataFrame) -> DataFrame:
    """(id, conn_count): neighbour entries summed over all lines an id heads."""
    return adjacency.groupBy("id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("conn_count"))


def directed_edges(adjacency: DataFrame) -> DataFrame:
    """(src, dst) from each heading id to each listed neighbour; repeats are kept,
    since the search takes distinct destinations of each round anyway."""
    return adjacency.select(
        F.col("id").alias("src"), F.explode("neighbors").alias("dst")
    ).filter(F.col("dst").isNotNull())


def all_nodes(adjacency: DataFrame) -> DataFrame:
    """Every id that heads a line or is listed as a neighbour."""
    heads = adjacency.select("id")
    listed = adjacency.select(F.explode("neighbors").alias("id"))
    return heads.unionByName(listed).filter(F.col("id").isNotNull()).distinct()


def with_degree_extreme(degrees: DataFrame, pick: str) -> DataFrame:
    """All ids tied at the highest (``pick='max'``) or lowest (``'min'``) degree.

    The extreme is one global value; it is joined back as a one-row broadcast.
    """
    agg = F.max("conn_count") if pick == "max" else F.min("conn_count")
    extreme = degrees.agg(agg.alias("conn_count"))
    return degrees.join(F.broadcast(extreme), "conn_count").select("id", "conn_count")


@dataclass
class SearchResult:
    """Outcome of a breadth-first search.

    ``distances`` holds (id, distance) for every reached node; ``level_sizes``
    the number of nodes found at each distance; ``last_round`` the round the
    search ended in; ``target_distance`` the target's distance or None.
    """

    distances: DataFrame
    level_sizes: list[int] = field(default_factory=list)
    last_round: int = 0
    target_distance: int | None = None


def _pick(df: DataFrame, n: int) -> DataFrame:
    return F.broadcast(df) if n <= BROADCAST_NODES else df


def bfs(
    edges: DataFrame,
    source: int,
    max_hops: int = 10,
    target: int | None = None,
) -> SearchResult:
    """Least directed hop counts from ``source``, up to ``max_hops``.

    Stops when a round discovers no new node, when ``max_hops`` is reached, or,
    if ``target`` is given, as soon as the target is reached.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # Parsed once and written to the shared folder; every round scans it.
    edges = edges.select("src", "dst").checkpoint(eager=True)
    frontier = spark.createDataFrame([(int(source),)], "id long")
    levels = [frontier.withColumn("distance", F.lit(0))]
    sizes = [1]
    found = 0 if target is not None and int(target) == int(source) else None
    r = 0
    while found is None and r < max_hops:
        visited = levels[0].select("id")
        for level in levels[1:]:
            visited = visited.unionByName(level.select("id"))
        step = edges.join(_pick(frontier, sizes[-1]), edges["src"] == frontier["id"], "left_semi")
        candidates = step.select(F.col("dst").alias("id")).distinct()
        fresh = candidates.join(_pick(visited, sum(sizes)), "id", "left_anti").checkpoint(eager=True)
        hit = F.lit(False) if target is None else F.col("id") == F.lit(int(target))
        stats = fresh.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("hit")).first()
        if stats["n"] == 0:
            break
        r += 1
        sizes.append(int(stats["n"]))
        levels.append(fresh.withColumn("distance", F.lit(r)))
        frontier = fresh
        if stats["hit"]:
            found = r
    distances = levels[0]
    for level in levels[1:]:
        distances = distances.unionByName(level)
    return SearchResult(distances, sizes, r, found)


def directed_links(adjacency: DataFrame) -> DataFrame:
    """Distinct (src, dst) links between different nodes."""
    return directed_edges(adjacency).filter(F.col("src") != F.col("dst")).distinct()


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """(id, score) of every node; the scores sum to 1.

    A node passes ``damping`` of its score on to the nodes it links to, in equal
    parts, or to all nodes where it has no link.  Rounds go on until no score
    changes by more than ``tolerance`` of itself.  Each round is written to the
    shared folder; only a few totals reach the driver.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    nodes = nodes.join(out, "id", "left").checkpoint()
    links = links.withColumnRenamed("src", "id").checkpoint()
    total = nodes.count()
    lost = F.sum(F.when(F.col("links").isNull(), F.col("score"))).alias("lost")
    ranked = nodes.withColumn("score", F.lit(1.0 / total) if total else F.lit(0.0))
    held, change = ranked.agg(lost).first()["lost"] or 0.0, 1.0
    while total and change > tolerance:
        passed = ranked.filter("links is not null").select("id", (F.col("score") / F.col("links")).alias("part"))
        received = links.join(passed, "id").groupBy(F.col("dst").alias("id")).agg(F.sum("part").alias("received"))
        score = F.lit((1 - damping + damping * held) / total) + damping * F.coalesce("received", F.lit(0.0))
        following = ranked.withColumnRenamed("score", "before").join(received, "id", "left")
        ranked = following.select("id", "links", "before", score.alias("score")).checkpoint()
        stats = ranked.agg(lost, F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change")).first()
        held, change = stats["lost"] or 0.0, stats["change"]
        ranked = ranked.drop("before")
    return ranked.select("id", "score")


def linked_neighbours(edges: DataFrame) -> DataFrame:
    """(id, partners, linked_pairs): a node's neighbours in the undirected graph, and how many pairs of them are neighbours too.

    Every edge points to the end with more neighbours, which leaves even a hub few
    edges of its own; so the pairs of edges from one node stay few, and each
    triangle is found once.
    """
    ends = edges.filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    ends = ends.checkpoint()
    each = ends.select(F.explode(F.array("a", "b")).alias("id"))
    degree = each.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    ranked = lambda name: degree.select(F.col("id").alias(name), F.struct("n", "id").alias(f"rank_{name}"))
    both = ends.join(ranked("a"), "a").join(ranked("b"), "b")
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    upward = both.select(low["id"].alias("low"), high["id"].alias("high"), high["n"].alias("n")).checkpoint()
    one, other = upward.select("low", F.col("high").alias("x"), F.col("n").alias("xn")), upward.select("low", F.col("high").alias("y"), F.col("n").alias("yn"))
    wedges = one.join(other, "low").filter(F.struct("xn", "x") < F.struct("yn", "y"))
    closing = upward.select(F.col("low").alias("x"), F.col("high").alias("y"))
    corners = wedges.join(closing, ["x", "y"]).select(F.explode(F.array("low", "x", "y")).alias("id"))
    found = corners.groupBy("id").agg(F.count(F.lit(1)).alias("linked_pairs"))
    return degree.join(found, "id", "left").select("id", F.col("n").alias("partners"), F.coalesce("linked_pairs", F.lit(0)).alias("linked_pairs"))
