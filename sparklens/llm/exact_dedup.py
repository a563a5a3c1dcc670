"""Exact duplicate removal that splits off the most copied texts.

Texts are compared by their SHA-256 digest.  A Misra-Gries summary of every
partition, merged over the table, holds each digest that covers more than
1 / (counters + 1) of the rows.  These few candidates are counted exactly and
broadcast, so the copies of a very common text are settled where they lie and
never meet in one task.  The other digests, whose groups are bounded by that
share, go through an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.llm.common import documents, settle, text_of

COUNTERS = 1024


def digest_of(text: str = "text") -> Column:
    """SHA-256 of the text in UTF-8, 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(text_of(text), 256))


def _summary(counters: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for pair in pc.value_counts(batch.column(0)).to_pylist():
                held[pair["values"]] = held.get(pair["values"], 0) + pair["counts"]
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = {k: n - cut for k, n in held.items() if n > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
            names=["digest", "n"],
        )

    return run


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them every one on more than 1 / (counters + 1) of the rows."""
    summaries = digests.select("digest").mapInArrow(_summary(counters), "digest binary, n long")
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def _winners(digests: DataFrame, best: Column, counters: int) -> DataFrame:
    """Exact size and winning row of the frequent digests; at most ``counters`` rows, made once."""
    found = digests.join(F.broadcast(frequent_digests(digests, counters)), "digest")
    exact = found.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    return settle(exact.filter("group_size > 1"), "frequent-digests")


def copy_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For every row: the doc_id that stays of its equal texts, and the number of copies.

    Of equal texts the row with the largest doc_id stays, a null id being the
    lowest; of several rows with that id one stays.  Null and empty texts are
    equal.  An empty table gives an empty result.
    """
    digests = settle(
        docs.select("doc_id", digest_of().alias("digest"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    best = F.max(F.struct("doc_id", "row"))
    winners = F.broadcast(_winners(digests, best, counters))
    group = Window.partitionBy("digest")
    rest = digests.join(winners, "digest", "left_anti").select(
        "digest", "doc_id", "row", F.count(F.lit(1)).over(group).alias("group_size"), best.over(group).alias("best")
    )
    return digests.join(winners, "digest").unionByName(rest).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts one row is kept, columns unchanged.

    The same rule as :func:`copy_groups`.  Copies of the most common texts are
    dropped before the texts are shuffled.
    """
    digests = docs.select("doc_id", digest_of().alias("digest"))
    winners = _winners(digests, F.max("doc_id"), counters).select(
        F.col("digest").alias("_digest"), F.col("best").alias("_best")
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), digest_of().alias("_digest"))
    left = rows.join(F.broadcast(winners), "_digest", "left").filter(
        "_best is null or _doc.doc_id = _best"
    )
    order = Window.partitionBy("_digest").orderBy(F.desc("_doc.doc_id"))
    return left.withColumn("_nth", F.row_number().over(order)).filter("_nth = 1").select("_doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return copy_groups(documents(spark, data_dir))
