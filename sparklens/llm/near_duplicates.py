"""Near duplicates by ProbMinHash signatures, banding and exact verification.

Texts are compared as sets of runs of five words.  A signature is a sample of
the set in which two texts agree with their Jaccard similarity;
texts that agree in all places of a band meet in a bucket.  Only pairs that
reach the wanted similarity on the whole sets become links, and linked texts form
a group.  In a bucket every text is first compared with the bucket's first one.
Where the others are still in different groups, their sets are brought together
and searched until any two of them are in one group or known not to be near.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.common import documents, settle, text_slices
from sparklens.llm.string_hash import BASE, scramble, word_run_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
# Word runs of a bucket's texts searched in one piece; larger buckets are split into blocks, and each two blocks searched.
BLOCK_RUNS = 4_000_000


def signatures(sets: Sequence[np.ndarray], weights: Sequence[np.ndarray], size: int) -> np.ndarray:
    """ProbMinHash signatures of weighted sets: for each set, ``size`` of its elements.

    Each element arrives at exponentially distributed intervals, the sooner the
    heavier it is, each time at a random place of the signature; a place keeps
    its earliest element.  An element is given up once its next arrival would
    be later than all places are taken, so most arrive only a few times.  Two
    sets agree in a place with their probability Jaccard similarity.
    """
    earliest = np.full((len(sets), size), np.inf)
    kept = np.zeros((len(sets), size), np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements, rates = np.concatenate(sets), np.concatenate(weights).astype(np.float64)
    times, turn = np.zeros(len(elements)), 0
    while len(elements):
        turn += 1
        chance = scramble(elements + np.uint64(turn * BASE % (1 << 64)))
        times = times - np.log(((chance >> np.uint64(11)) + 1.0) / (1 << 53)) / rates
        places = owners * size + (scramble(chance) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), places, times)
        first = np.flatnonzero(times == earliest.reshape(-1)[places])
        kept.reshape(-1)[places[first]] = elements[first]
        going = np.flatnonzero(times < earliest.max(axis=1)[owners])
        owners, elements, rates, times = owners[going], elements[going], rates[going], times[going]
    return kept


def _bands(texts: Sequence[str | None], words: int, bands: int, rows: int) -> list[np.ndarray]:
    """The bucket keys of each text; none for a text without words.

    All runs weigh the same, however often a text repeats them, as they do when
    two texts are compared.
    """
    runs = [np.unique(word_run_hashes(t or "", words)) for t in texts]
    places = signatures(runs, [np.ones(len(r)) for r in runs], bands * rows).reshape(len(texts), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(texts), bands)).copy()
    for i in range(rows):
        keys = scramble(keys * np.uint64(BASE) + places[:, :, i])
    return [k.view(np.int64) if len(r) else k[:0].view(np.int64) for k, r in zip(keys, runs)]


def _prints(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, digest of the text, and its bucket keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            digests = [blake2b((t or "").encode(), digest_size=16).digest() for t in texts]
            keys = pa.array(_bands(texts, words, bands, rows), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(digests, pa.binary()), keys], names=["doc_id", "digest", "keys"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, digest binary, keys array<long>")


def _word_runs(rows: DataFrame, words: int) -> DataFrame:
    """node and the set of its text's runs of words, as 32-bit hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sets = [np.unique((word_run_hashes(t or "", words) >> np.uint64(32)).astype(np.uint32)).view(np.int32) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.list_(pa.int32()))], names=["node", "runs"])

    return rows.select("node", "text").mapInArrow(run, "node long, runs array<int>")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets have at least this Jaccard similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("runs").alias("a_runs"))
    right = sets.select(F.col("node").alias("b"), F.col("runs").alias("b_runs"))
    common = F.size(F.array_intersect("a_runs", "b_runs"))
    all_runs = F.size("a_runs") + F.size("b_runs") - common
    return pairs.join(left, "a").join(right, "b").filter(common >= similarity * all_runs).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """node and the smallest node it is linked to, directly or through others."""
    both = settle(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = settle(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("label")), "labels")
    while True:
        # The least label among the neighbours, then the label of that label.
        heard = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("heard"))
        nearer = labels.join(heard, labels.node == heard.a).select("node", "label", F.least("label", "heard").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        moved = nearer.join(further, "via").select("node", F.col("label").alias("was"), F.least("via", "beyond").alias("label"))
        moved = settle(moved, "labels")
        labels = moved.select("node", "label")
        if moved.filter("was <> label").isEmpty():
            return labels


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several stretches, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def near_links(sets: Sequence[np.ndarray], labels: Sequence[int], similarity: float) -> list[tuple[int, int]]:
    """Near pairs that, with the groups given by ``labels``, connect all sets connected by any near pairs.

    Two near sets share one of their rarest elements, so only sets that do are
    compared.  Sets just linked are searched from next: one that is near to many
    others soon brings them into its group, where they need no comparison.
    """
    sizes = np.array([len(s) for s in sets])
    _, elements, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owners = np.repeat(np.arange(len(sets)), sizes)
    elements = rank[elements]
    elements = elements[np.lexsort((elements, owners))]
    starts = np.cumsum(sizes) - sizes

    rare = sizes - np.ceil(similarity * sizes - 1e-6).astype(np.int64) + 1
    rare = np.minimum(rare, sizes)
    places = _spans(starts, rare)
    places = places[np.argsort(elements[places], kind="stable")]
    holders = owners[places]
    first = np.searchsorted(elements[places], np.arange(len(counts) + 1))

    group, waiting = np.unique(labels, return_inverse=True)[1], np.ones(len(sets), bool)
    marked, links = np.zeros(len(counts), bool), []
    following = list(range(len(sets) - 1, -1, -1))
    while following:
        one = following.pop()
        if not waiting[one]:
            continue
        waiting[one] = False
        own = elements[starts[one] : starts[one] + sizes[one]]
        looked = own[: rare[one]]
        others = holders[_spans(first[looked], first[looked + 1] - first[looked])]
        others = np.unique(others[waiting[others] & (group[others] != group[one])])
        if not len(others):
            continue
        marked[own] = True
        ends = np.cumsum(sizes[others])
        hits = np.concatenate([[0], np.cumsum(marked[elements[_spans(starts[others], sizes[others])]])])
        marked[own] = False
        common = hits[ends] - hits[ends - sizes[others]]
        for other in others[common >= similarity * (sizes[one] + sizes[others] - common)].tolist():
            following.append(other)
            if group[other] != group[one]:
                links.append((one, other))
                group[group == group[other]] = group[one]
    return links


def _open_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """key, node and label of the texts in buckets where some of different groups were not compared.

    All were compared with the bucket's first text, which is left out.  Of
    buckets with the same texts one is enough.
    """
    named = members.filter("node <> leader").join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    texts = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("mix"), F.min("node").alias("least"), F.max("node").alias("most")]
    mixed = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), *texts).filter("low < high")
    return named.join(mixed.groupBy("n", "mix", "least", "most").agg(F.min("key").alias("key")).select("key"), "key")


def _remaining_links(members: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float, block_runs: int) -> DataFrame:
    """Links (a, b) between texts of one bucket that are in different groups so far."""
    found = settle(_open_buckets(members, labels), "open-buckets")
    sized = found.join(sets.select("node", F.size("runs").alias("size")), "node")
    blocks = sized.groupBy("key").agg(F.ceil(F.sum("size") / block_runs).cast("int").alias("blocks")).filter("blocks > 1")
    placed = found.join(blocks, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # With several blocks, each meets every other one, and so do the texts inside it.
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("blocks = 1 or block <> with")
    piece = F.struct("key", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))
    rows = placed.select(F.xxhash64(piece).alias("piece"), "node", "label").join(sets, "node")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(nodes: list, labels: list, runs: list) -> pa.RecordBatch:
            pairs = near_links(runs, labels, similarity)
            ends = [pa.array([nodes[p[side]] for p in pairs], pa.int64()) for side in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

        now, held = None, ([], [], [])
        for batch in batches:
            runs = batch.column("runs")
            values, offsets = runs.values.to_numpy(), runs.offsets.to_numpy()
            columns = (batch.column(c).to_pylist() for c in ("piece", "node", "label"))
            for row, (piece, node, label) in enumerate(zip(*columns)):
                if piece != now:
                    if len(held[0]) > 1:
                        yield linked(*held)
                    now, held = piece, ([], [], [])
                for part, value in zip(held, (node, label, values[offsets[row] : offsets[row + 1]].copy())):
                    part.append(value)
        if len(held[0]) > 1:
            yield linked(*held)

    return rows.repartition("piece").sortWithinPartitions("piece").select("piece", "node", "label", "runs").mapInArrow(run, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE_WORDS,
    bands: int = BANDS, rows: int = ROWS, block_runs: int = BLOCK_RUNS,
) -> DataFrame:
    """For every row: its group of near duplicates, the group's size, and whether the row stays.

    Columns: doc_id, group_id (the smallest doc_id of the group), group_size,
    n_texts (different texts in the group), kept.  Equal texts are always in one
    group; of each group the row with the smallest doc_id stays.  A text
    without words is near only to equal ones.  Null texts count as empty; null
    ids come last; rows that repeat an id and a text are kept or dropped alike.
    """
    prints = settle(_prints(docs, words, bands, rows), "prints")
    texts = prints.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"))
    texts = settle(texts.withColumn("node", F.monotonically_increasing_id()), "texts")
    entries = texts.select("node", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("leader")).filter("n > 1")
    members = settle(entries.join(shared.select("key", "leader"), "key"), "buckets")

    wanted = members.select("node").distinct().join(texts, "node").select("node", "digest", "first_id")
    read = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")))
    sets = settle(_word_runs(read, words), "word-runs")

    pairs = members.filter("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = settle(verified(pairs, sets, similarity), "links")
    further = _remaining_links(members, components(links), sets, similarity, block_runs)
    labels = components(links.unionByName(settle(further, "links")))

    grouped = texts.join(labels, "node", "left").select("digest", "first_id", F.coalesce("label", "node").alias("label"))
    sizes = prints.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).join(grouped, "digest")
    totals = sizes.groupBy("label").agg(
        F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size"), F.count(F.lit(1)).alias("n_texts")
    )
    return (
        prints.select("doc_id", "digest")
        .join(grouped.join(totals, "label").drop("first_id"), "digest")
        .select("doc_id", "group_id", "group_size", "n_texts", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that stay when of each group of near duplicates one is kept."""
    dropped = near_duplicate_groups(docs, **settings).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group stays."""
    return near_duplicate_groups(documents(spark, data_dir))
