"""Ranked search for the documents that share the most telling words with a text.

Documents are read in groups.  Within a group every term has its posting list,
the documents that hold it with what it adds to their scores.  A list is ordered
by similarity of the documents and cut into blocks, and a block is summed up by
the most that any of its documents can get from each term.  For a query, the
lists are visited from its most telling term on.  A block is passed over only if
its summary shows that none of its documents can reach the best ones found so
far, and the search ends when the terms left could lift no further document
there.  So the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.llm.common import documents, settle, text_slices

FOUND = 10
# Text of the queries that are answered in one pass over the documents.
QUERY_CHARS = 1_000_000
# Documents searched together, and their entries for terms of the queries.
GROUP_DOCUMENTS = 8192
GROUP_ENTRIES = 2_000_000
# Fewer documents where a query has very many terms: terms times documents of a group.
GROUP_CELLS = 8_000_000
BLOCK = 32
CENTRES = 64
DIRECTIONS = 16
NO_ID = -(2**63)
# Bytes that belong to terms become lower case, all others a space: letters, digits and everything beyond ASCII.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _entries(docs: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """doc_id, the number of terms, and which terms of the vocabulary a document has how often."""
    known = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = known.value.get
        for part, texts in text_slices(batches):
            lengths, found, times = [], [], []
            for text in texts:
                words = terms(text)
                ids = np.fromiter(map(place, words, repeat(-1)), np.int32, len(words))
                which, often = np.unique(ids[ids >= 0], return_counts=True)
                lengths.append(len(words))
                found.append(which)
                times.append(often.astype(np.int32))
            columns = [pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def weights(documents_of: np.ndarray, count: int) -> np.ndarray:
    """The weight of terms that so many of ``count`` documents have."""
    return np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(n) + 1))) for n in documents_of], np.int64)


class Group:
    """Documents with their posting lists in blocks of similar documents."""

    def __init__(self, ids: np.ndarray, owners: np.ndarray, found: np.ndarray, gains: np.ndarray, size: int):
        self.ids = ids
        # Documents are similar if their gains point the same way; a few random directions show that well enough.
        directions = np.random.default_rng(0).standard_normal((size, DIRECTIONS)).astype(np.float32)
        seen = np.zeros((len(ids), DIRECTIONS), np.float32)
        for i in range(DIRECTIONS):
            seen[:, i] = np.bincount(owners, directions[found, i] * gains, len(ids))
        seen /= np.linalg.norm(seen, axis=1, keepdims=True) + 1e-9
        centres = seen[:: max(1, len(ids) // CENTRES)]
        order = np.lexsort((owners, (seen @ centres.T).argmax(axis=1)[owners], found))
        self.holders, self.gains = owners[order], gains[order]
        self.starts = np.searchsorted(found[order], np.arange(size + 1))

    def search(self, wanted: np.ndarray, most: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``most`` best documents as (-score, id), from ``best`` and this group, for a query of these terms.

        The terms come in the order in which their lists are visited.
        """
        lists = [slice(a, b) for a, b in zip(self.starts[wanted], self.starts[wanted + 1]) if a < b]
        if not lists:
            return best
        table = np.zeros((len(lists), len(self.ids)), np.int64)
        for row, where in zip(table, lists):
            row[self.holders[where]] = self.gains[where]
        # The most that this term and those after it can add.
        left = np.cumsum(table.max(axis=1)[::-1])[::-1]
        new = np.ones(len(self.ids), bool)
        for where, rest in zip(lists, left):
            least = -best[-1][0] if len(best) == most else 1
            if rest < least:
                break
            holders = self.holders[where]
            inside = table[:, holders]
            starts = np.arange(0, len(holders), BLOCK)
            bounds = np.maximum.reduceat(inside, starts, axis=1).sum(axis=0)
            chosen = (np.repeat(bounds, BLOCK)[: len(holders)] >= least) & new[holders]
            holders, scores = holders[chosen], inside[:, chosen].sum(axis=0)
            new[holders] = False
            good = scores >= least
            holders, scores = holders[good], scores[good]
            if len(scores) > most:
                good = scores >= np.partition(scores, -most)[-most]
                holders, scores = holders[good], scores[good]
            best = sorted([*best, *zip((-scores).tolist(), self.ids[holders].tolist())])[:most]
        return best


def _groups(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held, documents_held, entries, step = [], 0, 0, min(most, 1024)
    for batch in batches:
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            held.append(part)
            documents_held, entries = documents_held + part.num_rows, entries + len(part.column("terms").flatten())
            if documents_held >= most or entries >= GROUP_ENTRIES:
                yield pa.Table.from_batches(held)
                held, documents_held, entries = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _answers(docs: DataFrame, queries: dict[object, list[bytes]], most: int) -> DataFrame:
    """query (a number), doc_id and score of the best documents of each task."""
    vocabulary = sorted({t for words in queries.values() for t in words})
    spark = docs.sparkSession
    entries = settle(_entries(docs, vocabulary), "query-terms")
    count, length = entries.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the queries.
    for row in entries.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weight, places = weights(holding, count), {t: i for i, t in enumerate(vocabulary)}
    asked = [np.array([places[t] for t in words], np.int64) for words in queries.values()]
    sent = spark.sparkContext.broadcast((weight, [a[np.argsort(-weight[a], kind="stable")] for a in asked]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, asked = sent.value
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        longest = max((len(a) for a in asked), default=0)
        for table in _groups(batches, max(1, min(GROUP_DOCUMENTS, GROUP_CELLS // max(longest, 1)))):
            table = table.combine_chunks()
            n = table.column("n").to_numpy()
            listed = table.column("terms").combine_chunks()
            owners = np.repeat(np.arange(len(n)), listed.value_lengths().to_numpy())
            found, times = listed.flatten().to_numpy(), table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = 100 - 90 + (90 * n * count) // max(length, 1)
            gains = weight[found] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[owners]))
            ids = table.column("doc_id").fill_null(NO_ID).to_numpy()
            group = Group(ids, owners, found, gains, len(weight))
            best = [group.search(a, most, b) for a, b in zip(asked, best)]
        rows = [(i, doc, -score) for i, answers in enumerate(best) for score, doc in answers]
        query, ids, scores = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(query, pa.int64()), pa.array([None if i == NO_ID else i for i in ids], pa.int64()), pa.array(scores, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return entries.filter(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = FOUND, query_chars: int = QUERY_CHARS) -> DataFrame:
    """The best documents for each item: item_id, rank from 1, doc_id and score.

    Scores follow BM25 in whole numbers; of equal ones the smaller doc_id comes
    first, a null one before all others.  Documents that share no term with an
    item, or only terms without weight, are left out.  An item's text is asked
    for each of its terms once; rows that repeat an item_id are one item with all
    their terms.  Repeated documents are ranked each.  Items are answered in
    passes over the documents, so that a pass holds about ``query_chars`` of
    their text; a longer item has a pass of its own.
    """
    spark = docs.sparkSession
    sizes = items.groupBy("item_id").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("chars"))
    # A row of two numbers for each item.
    turn = F.floor(F.sum("chars").over(Window.orderBy("item_id")) / query_chars).alias("turn")
    numbered = settle(sizes.select(F.col("item_id").alias("item"), turn), "query-turns")
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for row in numbered.select("turn").distinct().orderBy("turn").toLocalIterator():
        asked = items.join(numbered.filter(F.col("turn") == row.turn), F.col("item_id").eqNullSafe(F.col("item")))
        queries: dict[object, set[bytes]] = {}
        for item in asked.select("item_id", "text").collect():
            queries.setdefault(item.item_id, set()).update(terms(item.text))
        names = spark.createDataFrame(list(enumerate(queries)), f"query long, item_id {kind}")
        answers = _answers(docs, {k: sorted(v) for k, v in queries.items()}, most)
        found = found.unionByName(answers.join(F.broadcast(names), "query").drop("query"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
