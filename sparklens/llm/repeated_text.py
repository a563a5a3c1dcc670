"""Removal of byte strings that occur more than once in a corpus, by prefix doubling.

A string of ``span`` bytes is repeated when it also starts at another place.
Places get ranks by the bytes that follow them, first by few, then by more;
whatever is unique at one length needs no look at a longer one.

Ranking every byte would make many rows of each text byte.  So the first round
ranks only one place in each window of ``span`` bytes: the one whose seed, a
quarter as long, hashes lowest.  Equal strings choose the same place.  Starts
that share their seed's place are neighbours and form a stretch.  Stretches with
a unique seed are done; stretches that recur whole are repeated as they are;
only in the remaining ones, at the edges of repeats, every start is ranked by
the pair of its two halves' ranks.  Stretches travel as text for that, dealt by
seed; those of a very common seed are dealt by the ranks of their starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.common import documents, free_name, join_repeated, settle, text_slices
from sparklens.llm.string_hash import BASE, Hasher, scramble

SPAN = 200
# Different stretches that are ranked together in a task.
RANKED_TOGETHER = 20_000
# Different stretches of one seed above which its starts are ranked one by one.
COMMON_SEED = 5_000


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(data: bytes, span: int) -> tuple[np.ndarray, ...]:
    """First starts, numbers of starts, seed ranks and whole ranks of a text's stretches."""
    if len(data) < span:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    hasher, seed = Hasher(data), max(1, span // 4)
    ranks = hasher.windows(seed)
    # The place in the low half settles ties for the leftmost.
    placed = (ranks & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(ranks), dtype=np.uint64)
    at = _lowest(placed, span - seed + 1) & np.uint64(0xFFFFFFFF)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    last = np.append(first[1:], len(at)) - 1
    return first, last - first + 1, ranks[at[first].astype(np.int64)], hasher.stretches(first, last + span)


def _all_stretches(docs: DataFrame, span: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = [stretches((t or "").encode(), span) for t in texts]
            rows = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
            first, count, seed, whole = (np.concatenate(x) for x in zip(*found))
            columns = [part.column("doc_id").take(pa.array(rows)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))]
            columns += [pa.array(seed.view(np.int64)), pa.array(whole.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "count", "seed", "whole"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, first int, count int, seed long, whole long")


def _ranks(data: bytes, starts: np.ndarray, span: int) -> np.ndarray:
    """The rank of the string from each start on: that of the pair of its halves' ranks."""
    hasher, middle = Hasher(data), starts + span // 2
    return scramble(hasher.stretches(starts, middle) * np.uint64(BASE) + hasher.stretches(middle, starts + span))


def _texts_of_stretches(rows: DataFrame, span: int) -> DataFrame:
    """The text of the listed stretches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = []
            for row, (text, listed) in enumerate(zip(texts, part.column("listed").to_pylist())):
                data = (text or "").encode()
                found += [(row, x["place"], x["first"], data[x["first"] : x["first"] + x["count"] - 1 + span]) for x in listed]
            row, place, first, data = zip(*found) if found else ((), (), (), ())
            columns = [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(place, pa.int32()), pa.array(first, pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], names=["doc_id", "place", "first", "data"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "listed").mapInArrow(run, f"doc_id {kind}, place int, first int, data binary")


def _repeated_among(rows: DataFrame, span: int) -> DataFrame:
    """Runs of starts whose strings occur more than once among the stretches of one place."""

    def compare(table: pa.Table) -> pa.Table:
        texts = table.column("data").to_pylist()
        counts = np.array([max(0, len(t) - span + 1) for t in texts])
        ranks = np.concatenate([_ranks(t, np.arange(n), span) for t, n in zip(texts, counts)])
        _, which, often = np.unique(ranks, return_inverse=True, return_counts=True)
        again = np.zeros(len(ranks) + 2, np.int8)
        again[1:-1] = often[which] > 1
        owner = np.repeat(np.arange(len(texts)), counts)
        # A run ends with its stretch.
        change = np.diff(again) != 0
        change[1:-1] |= (np.diff(owner) != 0) & (again[1:-2] == 1)
        edges = np.append(np.flatnonzero(change), len(ranks))
        begins = edges[:-1][again[edges[:-1] + 1] == 1]
        ends = edges[np.searchsorted(edges, begins, "right")]
        row = owner[begins] if len(begins) else np.zeros(0, np.int64)
        first = table.column("first").to_numpy()[row] + begins - (np.cumsum(counts) - counts)[row]
        columns = [table.column("doc_id").take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array((ends - begins).astype(np.int32))]
        return pa.Table.from_arrays(columns, names=["doc_id", "first", "count"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("place").applyInArrow(compare, f"doc_id {kind}, first int, count int")


def _single_starts(rows: DataFrame, span: int) -> DataFrame:
    """Every start of the listed stretches with its rank."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            owners, starts, ranks = [], [], []
            for row, (text, listed) in enumerate(zip(texts, part.column("listed").to_pylist())):
                data = (text or "").encode()
                at = np.concatenate([np.arange(x["first"], x["first"] + x["count"]) for x in listed])
                at = at[at <= len(data) - span]
                ranks.append(_ranks(data, at, span))
                starts.append(at)
                owners.append(np.full(len(at), row))
            columns = [part.column("doc_id").take(pa.array(np.concatenate(owners))), pa.array(np.concatenate(starts).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(ranks).view(np.int64))], names=["doc_id", "first", "rank"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "listed").mapInArrow(run, f"doc_id {kind}, first int, rank long")


def repeated_starts(docs: DataFrame, span: int = SPAN, common_seed: int = COMMON_SEED) -> DataFrame:
    """doc_id, first, count: the starts of strings of ``span`` bytes that also start elsewhere."""
    found = settle(_all_stretches(docs, span), "stretches")
    seeds = found.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    seeds = settle(seeds.filter("n > 1").select("seed", "n", (F.col("low") < F.col("high")).alias("differ")), "repeated-seeds")
    shared = settle(join_repeated(found, seeds, ["seed"]), "shared-seeds")

    kinds = shared.filter("differ").groupBy("seed", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "count")).alias("one")
    )
    kinds = settle(kinds, "stretch-kinds")
    recurring = join_repeated(shared, kinds.filter("n > 1").select("seed", "whole", "n"), ["seed", "whole"])
    columns = ["doc_id", "first", "count"]
    known = shared.filter("not differ").select(columns).unionByName(recurring.select(columns))

    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    common = settle(kinds.groupBy("seed").count().filter(F.col("count") > common_seed).select("seed"), "common-seeds")
    if not common.isEmpty():
        listed = kinds.join(common, "seed").select("one.*").groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("listed"))
        ranked = settle(_single_starts(texts.join(listed, "doc_id"), span), "start-ranks")
        again = ranked.groupBy("rank").count().filter("count > 1").select("rank")
        known = known.unionByName(ranked.join(again, "rank").select("doc_id", "first", F.lit(1).alias("count")))
        kinds = kinds.join(common, "seed", "left_anti")

    places = max(1, -(-kinds.count() // RANKED_TOGETHER))
    place = F.pmod(F.xxhash64("seed"), F.lit(places)).cast("int").alias("place")
    listed = kinds.select("one.*", place).groupBy("doc_id").agg(F.collect_list(F.struct("first", "count", "place")).alias("listed"))
    return known.unionByName(_repeated_among(_texts_of_stretches(texts.join(listed, "doc_id"), span), span))


def cut(data: bytes, starts: Iterable[tuple[int, int]], span: int) -> tuple[bytes, int]:
    """The bytes that no listed string covers, and the number of removed runs."""
    change = np.zeros(len(data) + 2, np.int32)
    for first, count in starts:
        change[min(first, len(data))] += 1
        change[min(first + count - 1 + span, len(data))] -= 1
    gone = np.cumsum(change[: len(data)]) > 0
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def _with_starts(docs: DataFrame, starts: DataFrame) -> DataFrame:
    """All rows with what is to be cut from them; the texts are dealt as for ranking, so that Spark can reuse them."""
    with_id = docs.filter("doc_id is not null").join(starts, "doc_id", "left")
    return with_id.unionByName(docs.filter("doc_id is null").withColumn(starts.columns[1], F.lit(None)))


def remove_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the bytes that are left (``kept``) for every row.

    Every byte covered by a string of ``span`` bytes that also starts at any
    other place, in the same text or another, is removed; strings are judged on
    the texts as given.  A null text counts as empty.  Repeated rows are copies
    of each other and so lose all such bytes.  ``doc_id`` tells rows apart: a
    row without one stays whole, and rows that share one lose what either does.
    """
    starts = repeated_starts(docs, span).groupBy("doc_id").agg(F.collect_set(F.struct("first", "count")).alias("starts"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            before = [(t or "").encode() for t in texts]
            after = [
                cut(data, [(x["first"], x["count"]) for x in listed], span) if listed else (data, 0)
                for data, listed in zip(before, part.column("starts").to_pylist())
            ]
            sizes = [len(b) for b in before]
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64())]
            columns += [pa.array([n - len(a[0]) for n, a in zip(sizes, after)], pa.int64()), pa.array([a[1] for a in after], pa.int64())]
            columns += [pa.array([a[0] for a in after], pa.binary()), pa.array([hashlib.sha256(a[0]).hexdigest() for a in after])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return _with_starts(docs.select("doc_id", "text"), starts).mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def drop_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``, all other columns unchanged but ``n_chars``.

    The same bytes go as in :func:`remove_repeats`; a character that was cut in
    two goes whole.  A null text stays null, and no row is dropped.
    """
    listed_in = free_name(docs, "starts")
    starts = repeated_starts(docs, span).groupBy("doc_id").agg(F.collect_set(F.struct("first", "count")).alias(listed_in))
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            left = [
                cut(text.encode(), [(x["first"], x["count"]) for x in listed], span)[0].decode("utf-8", "ignore") if listed and text else text
                for text, listed in zip(texts, part.column(listed_in).to_pylist())
            ]
            changed = {"text": pa.array(left, pa.string())}
            if "n_chars" in names:
                kind = part.column("n_chars").type
                changed["n_chars"] = pa.array([None if t is None else len(t) for t in left], kind)
            yield pa.RecordBatch.from_arrays([changed.get(n, part.column(n)) for n in names], names=names)

    return _with_starts(docs, starts).select(*[F.col(f"`{n}`") for n in names], listed_in).mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated text of 200 bytes or more, and what is left of it."""
    return remove_repeats(documents(spark, data_dir)).drop("kept")
