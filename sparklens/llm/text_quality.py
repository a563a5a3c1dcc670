"""Rules that tell text worth training on from junk.

Beside plain counts (words, symbols, repeated lines and passages), every
document is weighed by its words and word pairs.  They are hashed into a fixed
number of buckets, and counted over the whole corpus and over documents that
people trusted.  The logarithm of how much likelier a document is under the
trusted counts than under the corpus', divided by its length, is its score.
Documents below a threshold go.  It is set so that hardly any of the trusted
documents that were not counted would go.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.common import documents, settle, text_slices
from sparklens.llm.string_hash import BASE, Hasher, scramble

BUCKETS = 1 << 16
# Labelled documents whose words make up the trusted counts; fewer if there are fewer.
TRUSTED_ROWS = 50_000
# Share of other trusted documents that the threshold may cost.
TRUSTED_LOSS = 0.002
# Scores are told apart down to one part in this many when the threshold is set.
STEPS = 1000
NUMBERS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 5
MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
SPACE = np.isin(np.arange(256), list(SPACES))
SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
WORD = re.compile(rb"[^ \t\n\x0b\x0c\r]")


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each word of a text given as bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return Hasher(data).stretches(edges[::2], edges[1::2]) if len(edges) else np.zeros(0, np.uint64)


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text has more than once."""
    runs = len(words) - window + 1
    if runs < 2:
        return 0
    found = np.zeros(runs, np.uint64)
    for i in range(window):
        found = found * np.uint64(BASE) + words[i : i + runs]
    _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def repeated_lines(data: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in data.split(b"\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def buckets_of(words: np.ndarray, buckets: int) -> np.ndarray:
    """The buckets of all words and pairs of neighbouring words."""
    pairs = scramble(words[:-1] * np.uint64(BASE) + words[1:])
    return (np.concatenate([words, pairs]) % np.uint64(buckets)).astype(np.int64)


def _words_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return data, word_hashes(data)


def bucket_counts(docs: DataFrame, trusted: Iterable[object], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all documents, and of those with one of the trusted ids."""
    known = docs.sparkSession.sparkContext.broadcast(frozenset(trusted))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, good = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for part, texts in text_slices(batches):
            found = [buckets_of(_words_of(t)[1], buckets) for t in texts]
            every += np.bincount(np.concatenate(found), minlength=buckets)
            chosen = [f for f, key in zip(found, part.column("doc_id").to_pylist()) if key in known.value]
            if chosen:
                good += np.bincount(np.concatenate(chosen), minlength=buckets)
        used = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(every[used]), pa.array(good[used])], names=["bucket", "n", "good"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "bucket long, n long, good long")
    every, good = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    # One row for each bucket.
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).collect():
        every[row.bucket], good[row.bucket] = row.n, row.good
    return every, good


def likelihood_ratios(every: np.ndarray, good: np.ndarray) -> np.ndarray:
    """For each bucket the logarithm of its trusted share over its share of the corpus, one count added to each."""
    return np.log((good + 1) / (good.sum() + len(good))) - np.log((every + 1) / (every.sum() + len(every)))


def measure(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id, the counts that rules use, and the mean ratio of the words and word pairs (``score``), for every row."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)
    # The first byte of each character that is no white space.
    letter = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)

    def one(text: str | None, ratios: np.ndarray) -> tuple[int, int, int, int, int, float]:
        data, words = _words_of(text)
        of_byte = np.bincount(data, minlength=256)
        score = float(ratios[buckets_of(words, len(ratios))].mean()) if len(words) else 0.0
        return len(words), int(of_byte[letter].sum()), int(of_byte[SYMBOL].sum()), repeated_lines(data.tobytes()), repeated_words(words), score

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = list(zip(*(one(t, sent.value) for t in texts)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found)], names=["doc_id", *NUMBERS, "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {', '.join(f'{n} long' for n in NUMBERS)}, score double")


def threshold(scores: DataFrame, loss: float = TRUSTED_LOSS) -> float | None:
    """The highest score, to a thousandth, below which no more than this share of the rows lies; none without rows."""
    # Scores are logarithms of ratios of counts, so there are a few ten thousand steps at most.
    steps = scores.groupBy(F.floor(F.col("score") * STEPS).alias("step")).count().orderBy("step").collect()
    allowed = loss * sum(r["count"] for r in steps)
    for row in steps:
        allowed -= row["count"]
        if allowed < 0:
            return row.step / STEPS
    return None


def judge(docs: DataFrame, trusted: DataFrame, trusted_rows: int = TRUSTED_ROWS, loss: float = TRUSTED_LOSS) -> DataFrame:
    """For every row its counts, whether the plain rules reject it (``base_failed``), its ``score`` and whether it is ``kept``.

    ``trusted`` holds the ``doc_id`` of documents known to be good.  Half of
    them, and ``trusted_rows`` at most, are counted; the others set the
    threshold.  Without any, only the plain rules decide.  A null text has no
    words and fails; rows that repeat an id are judged each.
    """
    ids = trusted.filter("doc_id is not null").select("doc_id").distinct()
    half = F.xxhash64("doc_id") % 2 == 0
    counted = [r.doc_id for r in ids.filter(half).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(trusted_rows).collect()]
    every, good = bucket_counts(docs, counted)
    measured = settle(measure(docs, likelihood_ratios(every, good)), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    least = threshold(judged.filter("not base_failed").join(ids.filter(~half), "doc_id"), loss) if good.any() else None
    kept = ~F.col("base_failed") & (F.lit(True) if least is None else F.col("score") >= least)
    return judged.select("doc_id", *NUMBERS, "base_failed", kept.alias("kept"), "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough, judged by those that people labelled good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge(documents(spark, data_dir), labels.filter("quality = 1 and toxic = 0"))
