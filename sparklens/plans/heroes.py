"""Jobs over the co-appearance graph (text lines: an id, then neighbour ids) and hero names.

Degrees count neighbour entries over all lines an id heads (repeats count,
degree-0 ids are kept); names join by id and unnamed ids drop out.  Searches
follow edges as listed, from the heading id to each neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators import graph
from sparklens.operators.relational import join_names, one_per_key
from sparklens.session import ensure_checkpoint_dir
from sparklens.sources import files
from sparklens.sources.tables import read_table

DEFAULT_SOURCE = 1
DEFAULT_TARGET = 14
DEFAULT_MAX_HOPS = 10


def graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The co-appearance graph, one text line per row."""
    return read_table(spark, data_dir, "hero_graph")


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hero names keyed as ``id``."""
    return read_table(spark, data_dir, "hero_names").select(F.col("hero_id").alias("id"), "name")


def hero_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased names with their alias (before the first '/'), first word
    (before the first space) and number of space-separated parts, empty parts
    counted."""
    n = read_table(spark, data_dir, "hero_names")
    low = F.lower(F.col("name"))
    parts = F.when(low == "", F.lit(1)).otherwise(F.size(F.split(low, " ", -1)))
    return n.select(
        "hero_id",
        low.alias("name_lower"),
        F.substring_index(low, "/", 1).alias("alias"),
        F.substring_index(low, " ", 1).alias("first_word"),
        parts.cast("int").alias("n_parts"),
    )


def hero_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, neighbors) for every non-blank graph line."""
    return graph.parse_adjacency(graph_lines(spark, data_dir))


def hero_degree_of(lines: DataFrame) -> DataFrame:
    """(id, conn_count) from graph lines: neighbour entries summed per heading id."""
    return graph.node_degree(graph.parse_adjacency(lines))


def hero_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-appearance count of every id that heads a line."""
    return hero_degree_of(graph_lines(spark, data_dir))


def hero_degree_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Degrees from a graph text file read one row per line."""
    return hero_degree_of(files.scan_text(spark, path))


def hero_degree_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of the heroes that have a name; unnamed ids drop out."""
    named = join_names(hero_degree(spark, data_dir), names(spark, data_dir), "id")
    return named.select("id", "name", "conn_count")


def _extreme(spark: SparkSession, data_dir: str, pick: str) -> DataFrame:
    tied = graph.with_degree_extreme(hero_degree(spark, data_dir), pick)
    named = join_names(tied, names(spark, data_dir), "id")
    return named.select("id", "name", "conn_count").orderBy("name", "id")


def most_connected_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named heroes tied at the highest degree, ordered by name."""
    return _extreme(spark, data_dir, "max")


def least_connected_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named heroes tied at the lowest degree (which may be 0), ordered by name."""
    return _extreme(spark, data_dir, "min")


def heroes_with_degree(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Named heroes whose degree is exactly ``n``."""
    deg = hero_degree(spark, data_dir).filter(F.col("conn_count") == n)
    return join_names(deg, names(spark, data_dir), "id").select("id", "name", "conn_count")


def _search(spark, data_dir, source, max_hops, target=None):
    adjacency = hero_adjacency(spark, data_dir)
    if adjacency.filter(F.col("id") == int(source)).limit(1).count() == 0:
        raise ValueError(f"source {source} heads no line of the graph")
    edges = graph.directed_edges(adjacency)
    return graph.bfs(edges, source, max_hops, target), adjacency


def hero_bfs_distances(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Least directed hop count from ``source`` to every node within ``max_hops``."""
    result, _ = _search(spark, data_dir, source, max_hops)
    return result.distances.select("id", F.col("distance").cast("int"))


def hero_reach_counts(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Number of nodes at each hop distance from ``source``."""
    result, _ = _search(spark, data_dir, source, max_hops)
    rows = [(d, n) for d, n in enumerate(result.level_sizes)]
    return spark.createDataFrame(rows, "distance int, n long")


def degrees_of_separation(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Hops from ``source`` to ``target``; 0 for the source itself, -1 when not reached."""
    result, _ = _search(spark, data_dir, source, max_hops, target)
    d = result.target_distance if result.target_distance is not None else -1
    return spark.createDataFrame([(int(source), int(target), int(d))], "source long, target long, distance int")


def bfs_round_status(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Per round r: unvisited, discovered (distance r) and processed (distance < r) node counts."""
    result, adjacency = _search(spark, data_dir, source, max_hops, target)
    total = graph.all_nodes(adjacency).count()
    sizes = result.level_sizes
    found = result.target_distance
    rows = []
    for r in range(result.last_round + 1):
        processed = sum(sizes[:r])
        discovered = sizes[r] if r < len(sizes) else 0
        hit = found is not None and found <= r
        rows.append((r, total - processed - discovered, discovered, processed, hit))
    return spark.createDataFrame(
        rows, "round int, unvisited long, discovered long, processed long, target_found boolean"
    )


# Reference SQL (DuckDB dialect) for the graph jobs.
NAME_PARTS_SQL = """
SELECT hero_id, lower(name) AS name_lower, split_part(lower(name), '/', 1) AS alias,
       split_part(lower(name), ' ', 1) AS first_word,
       CAST(len(string_split(lower(name), ' ')) AS INT) AS n_parts
FROM hero_names
"""
ADJACENCY_SQL = """
WITH t AS (
  SELECT string_split_regex(trim(value, ' '), ' +') AS tok FROM hero_graph WHERE trim(value, ' ') <> ''
)
SELECT TRY_CAST(tok[1] AS BIGINT) AS id, list_transform(tok[2:], lambda x: TRY_CAST(x AS BIGINT)) AS neighbors FROM t
"""
DEGREE_SQL = (
    "WITH a AS (" + ADJACENCY_SQL + ") "
    "SELECT id, CAST(sum(len(neighbors)) AS BIGINT) AS conn_count FROM a GROUP BY id"
)
DEGREE_NAMED_SQL = (
    "WITH d AS (" + DEGREE_SQL + "), n AS (SELECT DISTINCT hero_id, name FROM hero_names) "
    "SELECT d.id, n.name, d.conn_count FROM d JOIN n ON d.id = n.hero_id"
)
MOST_CONNECTED_SQL = (
    "WITH d AS (" + DEGREE_NAMED_SQL + ") "
    "SELECT * FROM d WHERE conn_count = (SELECT max(conn_count) FROM (" + DEGREE_SQL + ")) ORDER BY name"
)
LEAST_CONNECTED_SQL = (
    "WITH d AS (" + DEGREE_NAMED_SQL + ") "
    "SELECT * FROM d WHERE conn_count = (SELECT min(conn_count) FROM (" + DEGREE_SQL + ")) ORDER BY name"
)
WITH_DEGREE_ONE_SQL = "WITH d AS (" + DEGREE_NAMED_SQL + ") SELECT * FROM d WHERE conn_count = 1"
# Least hop counts by a recursive search; {source} and {max_hops} are parameters.
BFS_DISTANCES_SQL = (
    "WITH RECURSIVE a AS (" + ADJACENCY_SQL + "), "
    "e AS (SELECT DISTINCT id AS src, unnest(neighbors) AS dst FROM a), "
    "r(id, distance) AS (SELECT CAST({source} AS BIGINT), 0 UNION "
    "SELECT e.dst, r.distance + 1 FROM r JOIN e ON e.src = r.id WHERE r.distance < {max_hops}) "
    "SELECT id, CAST(min(distance) AS INT) AS distance FROM r GROUP BY id"
)


def _hub(spark: SparkSession, data_dir: str) -> int | None:
    """The most connected hero, of several the one with the lowest id; one row reaches the driver."""
    first = hero_degree(spark, data_dir).orderBy(F.desc("conn_count"), "id").select("id").first()
    return None if first is None else int(first["id"])


def hub_reach_counts(spark: SparkSession, data_dir: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Heroes at each hop distance from the most connected hero."""
    hub = _hub(spark, data_dir)
    if hub is None:
        return spark.createDataFrame([], "source long, distance int, n long")
    result, _ = _search(spark, data_dir, hub, max_hops)
    rows = [(hub, d, n) for d, n in enumerate(result.level_sizes)]
    return spark.createDataFrame(rows, "source long, distance int, n long")


def hub_distances(spark: SparkSession, data_dir: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Least directed hop count from the most connected hero to every hero within ``max_hops``."""
    hub = _hub(spark, data_dir)
    return spark.createDataFrame([], "id long, distance int") if hub is None else hero_bfs_distances(spark, data_dir, hub, max_hops)


def _last_hero(spark: SparkSession, data_dir: str) -> int:
    return int(hero_degree(spark, data_dir).agg(F.max("id")).first()[0])


def hub_separation(spark: SparkSession, data_dir: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Hops from the most connected hero to the one with the highest id, -1 when not reached."""
    hub = _hub(spark, data_dir)
    if hub is None:
        return spark.createDataFrame([], "source long, target long, distance int")
    return degrees_of_separation(spark, data_dir, hub, _last_hero(spark, data_dir), max_hops)


def hub_round_status(spark: SparkSession, data_dir: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Unvisited, discovered and processed heroes in each round of that search."""
    hub = _hub(spark, data_dir)
    if hub is None:
        return spark.createDataFrame([], "round int, unvisited long, discovered long, processed long, target_found boolean")
    return bfs_round_status(spark, data_dir, hub, _last_hero(spark, data_dir), max_hops)


HUB_REACH_COUNTS_SQL = (
    "WITH RECURSIVE a AS (" + ADJACENCY_SQL + "), "
    "d AS (SELECT id, sum(len(neighbors)) AS c FROM a GROUP BY id), "
    "hub AS (SELECT id FROM d ORDER BY c DESC, id LIMIT 1), "
    "e AS (SELECT DISTINCT id AS src, unnest(neighbors) AS dst FROM a), "
    "r(id, distance) AS (SELECT id, 0 FROM hub UNION "
    "SELECT e.dst, r.distance + 1 FROM r JOIN e ON e.src = r.id WHERE r.distance < 10), "
    "m AS (SELECT id, min(distance) AS distance FROM r GROUP BY id) "
    "SELECT (SELECT id FROM hub) AS source, CAST(distance AS INT) AS distance, count(*) AS n FROM m GROUP BY distance"
)


def hero_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, name, score): every hero's PageRank over distinct links; the name is null where unknown."""
    adjacency = hero_adjacency(spark, data_dir)
    scores = graph.pagerank(graph.all_nodes(adjacency), graph.directed_links(adjacency))
    return scores.join(one_per_key(names(spark, data_dir), "id"), "id", "left").select("id", "name", "score")


def hero_circle_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hero, how many of the pairs of those they appear with also appear with each other."""
    ensure_checkpoint_dir(spark)
    adjacency = hero_adjacency(spark, data_dir)
    circles = graph.linked_neighbours(graph.directed_links(adjacency))
    everyone = graph.all_nodes(adjacency).join(circles, "id", "left").fillna(0, ["partners", "linked_pairs"])
    pairs = F.col("partners") * (F.col("partners") - 1) / 2
    return everyone.join(one_per_key(names(spark, data_dir), "id"), "id", "left").select(
        "id", "name", "partners", "linked_pairs", F.when(F.col("partners") > 1, F.col("linked_pairs") / pairs).alias("density")
    )


CIRCLE_DENSITY_SQL = (
    "WITH a AS (" + ADJACENCY_SQL + "), "
    "e AS (SELECT id AS src, unnest(neighbors) AS dst FROM a), "
    "u AS (SELECT DISTINCT src AS a, dst AS b FROM (SELECT * FROM e UNION ALL SELECT dst, src FROM e) WHERE src <> dst), "
    "nodes AS (SELECT id FROM a UNION SELECT dst FROM e WHERE dst IS NOT NULL), "
    "p AS (SELECT a AS id, count(*) AS partners FROM u GROUP BY a), "
    "l AS (SELECT x.a AS id, count(*) AS linked_pairs FROM u x JOIN u y ON x.a = y.a AND x.b < y.b "
    "JOIN u z ON z.a = x.b AND z.b = y.b GROUP BY x.a), "
    "n AS (SELECT DISTINCT hero_id, name FROM hero_names) "
    "SELECT nodes.id, name, coalesce(partners, 0) AS partners, coalesce(linked_pairs, 0) AS linked_pairs, "
    "CASE WHEN partners > 1 THEN coalesce(linked_pairs, 0) / (partners * (partners - 1) / 2) END AS density "
    "FROM nodes LEFT JOIN p ON p.id = nodes.id LEFT JOIN l ON l.id = nodes.id LEFT JOIN n ON n.hero_id = nodes.id"
)

_REACHED = "WITH d AS (" + BFS_DISTANCES_SQL.format(source=DEFAULT_SOURCE, max_hops=DEFAULT_MAX_HOPS) + ") "
REACH_COUNTS_SQL = _REACHED + "SELECT distance, count(*) AS n FROM d GROUP BY distance"
SEPARATION_SQL = _REACHED + (
    f"SELECT CAST({DEFAULT_SOURCE} AS BIGINT) AS source, CAST({DEFAULT_TARGET} AS BIGINT) AS target, "
    f"coalesce((SELECT distance FROM d WHERE id = {DEFAULT_TARGET}), -1) AS distance"
)
ROUND_STATUS_SQL = (
    _REACHED[:-1] + ", a AS (" + ADJACENCY_SQL + "), "
    "v AS (SELECT id FROM a UNION SELECT unnest(neighbors) FROM a), "
    f"t AS (SELECT coalesce((SELECT distance FROM d WHERE id = {DEFAULT_TARGET}), (SELECT max(distance) FROM d)) AS last), "
    "r AS (SELECT unnest(range(0, last + 1)) AS round FROM t) "
    "SELECT CAST(round AS INT) AS round, count(*) FILTER (WHERE distance IS NULL OR distance > round) AS unvisited, "
    "count(*) FILTER (WHERE distance = round) AS discovered, count(*) FILTER (WHERE distance < round) AS processed, "
    f"coalesce(bool_or(v.id = {DEFAULT_TARGET} AND distance <= round), false) AS target_found "
    "FROM r, v LEFT JOIN d ON d.id = v.id WHERE v.id IS NOT NULL GROUP BY round"
)
