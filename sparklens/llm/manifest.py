"""A Merkle manifest of a data set: one root hash, and for every row a proof that it belongs to it.

Rows are the leaves of one tree for each language, in the order of their ids,
and the languages' roots are the leaves of the tree on top.  The rows are not
sorted for that.  Their ids are kept as a bitmap for each language, of which
only the words with a bit exist, and a directory over the words counts the rows
before each of them; the place of a row is that count plus the bits below its
own.  Nodes are then put into slots keyed by their place, and each block of
slots is hashed upwards by several levels at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.llm.common import documents, settle

FAN_BITS = 3
FAN = 1 << FAN_BITS
# Levels that are hashed at once, in a block of FAN ** LEVELS nodes.
LEVELS = 4
# Bits of a place that each level of the directory covers, above the 6 of a word.
DIRECTORY_BITS = (16, 21)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def hash_of(*columns: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes and its value, a null one as a dash."""
    value = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in value]), 256)


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and all other characters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _before(level: DataFrame, group: Sequence[str], bits: Sequence[int]) -> DataFrame:
    """group, place, the rows at smaller places (``before``) and all rows of the group (``total``).

    ``level`` has the columns of ``group``, place and n.  No window holds more
    than 2 ** 21 places.
    """
    if not bits:
        order = Window.partitionBy(*group).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        total = F.sum("n").over(Window.partitionBy(*group))
        return level.select(*group, "place", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"), total.alias("total"))
    node = F.shiftright("place", bits[0])
    upper = _before(level.groupBy(*group, node.alias("place")).agg(F.sum("n").alias("n")), group, bits[1:])
    order = Window.partitionBy(*group, "node").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = level.withColumn("node", node).withColumn("inside", F.coalesce(F.sum("n").over(order), F.lit(0)))
    upper = upper.withColumnRenamed("place", "node").withColumnRenamed("before", "outside")
    return inside.join(upper, [*group, "node"]).select(*group, "place", (F.col("inside") + F.col("outside")).alias("before"), "total")


def bitmap_index(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """The values of each group as the words of a bitmap, with the number of rows before each word.

    ``repeats`` lists the values of a word that several rows have, and how many
    more than one.
    """
    bit = F.col(value).bitwiseAND(63).cast("int")
    each = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    more = F.when(F.col("n") > 1, F.struct(bit.alias("bit"), (F.col("n") - 1).alias("more")))
    words = each.groupBy(*group, F.shiftright(value, 6).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"),
        F.sum("n").alias("n"),
        F.collect_list(more).alias("repeats"),
    )
    return words.drop("n").join(_before(words.select(*group, "place", "n"), group, DIRECTORY_BITS), [*group, "place"])


def rank(rows: DataFrame, group: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with their place in their group (``slot``, from 0) in the order of the values, and the group's size (``total``).

    The values are 64-bit integers, and the last one tells all rows apart.  Of
    the columns of ``group`` none is null.
    """
    value, *others = values
    index = settle(bitmap_index(rows, group, value), "bitmap-index")
    bit = F.col(value).bitwiseAND(63).cast("int")
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))))
    earlier = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + F.when(r["bit"] < bit, r["more"]).otherwise(0))
    found = rows.withColumn("place", F.shiftright(value, 6)).join(index, [*group, "place"])
    found = found.withColumn("slot", F.col("before") + below + earlier).withColumn("tied", F.exists("repeats", lambda r: r["bit"] == bit))
    found = found.drop("place", "bits", "repeats", "before")
    if not others or index.filter(F.size("repeats") > 0).isEmpty():
        return found.drop("tied")
    slot, total = f"slot by {value}", f"total by {value}"
    first = found.filter("tied").drop("tied").withColumnsRenamed({"slot": slot, "total": total})
    among = rank(first, [*group, value], others).withColumns({"slot": F.col(slot) + F.col("slot"), "total": F.col(total)})
    return found.filter("not tied").drop("tied").unionByName(among.drop(slot, total))


def _parent(nodes: Iterable[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _height(total: int, most: int) -> int:
    """Levels above ``total`` nodes, but not more than ``most``."""
    height = 0
    while total > 1 and height < most:
        total, height = -(-total // FAN), height + 1
    return height


def levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes of a block and of each level above them."""
    found = [nodes]
    for _ in range(height):
        nodes = [_parent(nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)]
        found.append(nodes)
    return found


def siblings(found: list[list[str]], slot: int) -> list[str]:
    """For each level of a block, what stands left and right of the path from a slot to the top."""
    path = []
    for nodes in found[:-1]:
        first = slot - slot % FAN
        path += ["".join(nodes[first:slot]), "".join(nodes[slot + 1 : first + FAN])]
        slot //= FAN
    return path


def fold(node: str, path: Sequence[str]) -> str:
    """The root that follows from a node and what stands left and right of its path."""
    for i in range(0, len(path), 2):
        node = _parent((path[i], node, path[i + 1]))
    return node


def _block(at_once: int) -> Column:
    return F.shiftright("slot", FAN_BITS * at_once)


def _slots(block: pa.Table, at_once: int) -> tuple[list[int], list[str], int]:
    """Each row's slot in its block, the hashes in slot order, and the levels above them."""
    slots = [s % FAN**at_once for s in block.column("slot").to_pylist()]
    nodes = [""] * len(slots)
    for slot, node in zip(slots, block.column("hash").to_pylist()):
        nodes[slot] = node
    return slots, nodes, _height(block.column("total")[0].as_py(), at_once)


def climb(nodes: DataFrame, at_once: int = LEVELS) -> list[DataFrame]:
    """The nodes (tree, slot, total, hash), then at least once those some levels higher, up to one for each tree."""
    rounds = [nodes]

    def run(block: pa.Table) -> pa.Table:
        _, hashes, height = _slots(block, at_once)
        total = -(-block.column("total")[0].as_py() // FAN**at_once)
        slot = block.column("slot")[0].as_py() // FAN**at_once
        return pa.table({"tree": [block.column("tree")[0].as_py()], "slot": [slot], "total": [total], "hash": [levels(hashes, height)[-1][0]]})

    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1 or len(rounds) == 1:
        blocks = rounds[-1].select("tree", "slot", "total", "hash").groupBy("tree", _block(at_once))
        rounds.append(settle(blocks.applyInArrow(run, "tree string, slot long, total long, hash string"), "tree-nodes"))
        most = -(-most // FAN**at_once)
    return rounds


def descend(rounds: list[DataFrame], tops: DataFrame, at_once: int = LEVELS) -> DataFrame:
    """tree, slot and the path of every node of the second round, given the paths of the last round's."""
    paths = tops

    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        slots, hashes, height = _slots(block, at_once)
        found, upper = levels(hashes, height), above.column("path")[0].as_py()
        path = pa.array([siblings(found, s) + upper for s in slots], pa.list_(pa.string()))
        return pa.table({"tree": block.column("tree"), "slot": block.column("slot"), "path": path})

    for nodes in reversed(rounds[1:-1]):
        blocks = nodes.groupBy("tree", _block(at_once))
        paths = blocks.cogroup(paths.groupBy("tree", "slot")).applyInArrow(run, "tree string, slot long, path array<string>")
    return paths


def manifest(
    rows: DataFrame, leaf: Column, changed: Column, tree: str = "lang", key: str = "doc_id", at_once: int = LEVELS
) -> DataFrame:
    """For every row its key, leaf, its tree's root (``subroot``), the root, the hash of its proof, and whether it verifies.

    ``leaf`` is the row's hash at the time of the manifest and ``changed`` the
    one found later; ``folded_root`` is recomputed from the latter.  Trees are
    ordered by name, a null one first.  Rows that share a key are ordered by
    their leaves, so that the root never depends on how the table is stored; a
    null key comes first.  An empty table gives no rows.
    """
    leaves = rows.select(
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("+"), F.col(tree)), F.lit("")).alias("tree"),
        F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("id"),
        leaf.alias("hash"),
        changed.alias("changed"),
        F.monotonically_increasing_id().alias("row"),
    )
    leaves = settle(leaves.withColumn("second", F.xxhash64("hash")), "leaves")
    placed = settle(rank(leaves, ["tree"], ["id", "second", "row"]).select("tree", "slot", "total", "hash", "changed", "key"), "placed-leaves")

    trees = climb(placed, at_once)
    order = Window.orderBy("tree")
    # One row for each tree.
    roots = trees[-1].select("tree", "hash")
    numbered = roots.select(
        F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("long").alias("slot"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total"), "hash", F.col("tree").alias("name"),
    )
    numbered = settle(numbered, "tree-roots")
    top = climb(numbered, at_once)
    none = F.array().cast("array<string>")
    above = descend([top[0], *top], top[-1].select("tree", "slot", none.alias("path")), at_once)
    tops = above.join(numbered.drop("tree", "total"), "slot").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("slot"), "path", F.col("hash").alias("subroot"))
    root = top[-1].select(F.col("hash").alias("root"))

    blocks = descend(trees, tops.select("tree", "slot", "path"), at_once).join(tops.select("tree", "subroot"), "tree").join(F.broadcast(root))

    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        slots, hashes, height = _slots(block, at_once)
        found = levels(hashes, height)
        upper, subroot, root = (above.column(c)[0].as_py() for c in ("path", "subroot", "root"))
        proofs, folded = [], []
        for slot, changed in zip(slots, block.column("changed").to_pylist()):
            path = siblings(found, slot) + upper
            proofs.append(_parent(path))
            folded.append(fold(changed, path))
        n = len(slots)
        columns = [block.column("key"), block.column("hash"), [subroot] * n, [root] * n, proofs, folded, [f == root for f in folded]]
        return pa.table(dict(zip([key, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"], columns)))

    kind = rows.schema[key].dataType.simpleString()
    return placed.groupBy("tree", _block(at_once)).cogroup(blocks.groupBy("tree", "slot")).applyInArrow(
        run, f"{key} {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against texts of which a third came back in lower case."""
    docs = documents(spark, data_dir)
    fields = lambda text: hash_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    touched = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.col("text")
    return manifest(docs, fields(text), fields(F.when(touched, ascii_lower(text)).otherwise(text)))
