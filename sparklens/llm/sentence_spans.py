"""Removal of repeated passages, by runs of several consecutive sentences.

From every sentence on, the next ones are taken until they are several and make
up a minimum of words.  Runs that occur more than once in the corpus are found
by their hashes; their first occurrence stays, and every sentence covered by a
later one is removed.  Long sentences are cut into parts that count as sentences
here, at places that depend only on the words around them, so that every repeated
passage of 50 words holds a whole run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.common import documents, join_repeated, settle, text_slices
from sparklens.llm.string_hash import Hasher, scramble, sequence_hashes

SENTENCES = 3
WORDS = 15
# A sentence ends at its closing sign or at a line break.  Sentences of more
# words than this are also cut at commas, and where that leaves more, at words.
LONG_SENTENCE = 12
CLOSING = ".!?…‼⁇⁈⁉。｡．！？؟۔।॥።፧፨။៕"
PAUSE = ",;:、､，；：،؛፣፤፥፦၊។"
SENTENCE = re.compile(rf"[^{CLOSING}\n]*(?:[{CLOSING}]+|\n|$)\s*")
CLAUSE = re.compile(rf"[^{PAUSE}]*[{PAUSE}]*\s*")
# Letters and signs of scripts without spaces between words: Thai, Lao, Burmese,
# Khmer, Japanese and Chinese.  Each can be a place to cut; two count as a word.
UNSPACED = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
)
LETTER = re.compile(f"[{UNSPACED}]")
UNIT = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
LETTERS_PER_WORD = 2
WIDE_SPACE = re.compile(r"[^\S\x00-\x7f]")


@lru_cache(1 << 16)
def _order(word: str) -> int:
    return crc32(word.encode())


def _cut(clause: str, units: list[str]) -> list[str]:
    """The clause cut before the word with the least hash of every ``LONG_SENTENCE`` consecutive ones."""
    order = [_order(u) for u in units]
    least, chosen = -1, []
    for end in range(LONG_SENTENCE, len(order) + 1):
        start = end - LONG_SENTENCE
        if least < start:
            near = order[start:end][::-1]
            least = end - 1 - near.index(min(near))
        elif order[end - 1] <= order[least]:
            least = end - 1
        else:
            continue
        chosen.append(least)
    found, at, begun, last = [], 0, 0, 0
    for place in chosen:
        for unit in units[last:place]:
            at = clause.index(unit, at) + len(unit)
        last = place
        start = clause.index(units[place], at)
        if place:
            found.append(clause[begun:start])
            begun = start
    return [*found, clause[begun:]]


def sentences(text: str) -> list[str]:
    """The text cut into sentences and parts of long ones; joined they give the text."""
    units = UNIT.findall if not text.isascii() and LETTER.search(text) else str.split
    found: list[str] = []
    for part in SENTENCE.findall(text):
        if len(units(part)) <= LONG_SENTENCE:
            found += [part] if part else []
            continue
        for clause in CLAUSE.findall(part):
            inside = units(clause)
            if len(inside) > LONG_SENTENCE:
                found += _cut(clause, inside)
            elif clause:
                found.append(clause)
    return found


def _words(plain: str) -> float:
    """The number of words; in scripts without spaces, by the number of letters."""
    if plain.isascii():
        return plain.count(" ") + 1
    rest, letters = LETTER.subn(" ", plain)
    return len(rest.split()) + letters / LETTERS_PER_WORD


def _words_in(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each word of a text cut into parts, and for each part its first word and how many words it counts for."""
    if not text.isascii() and WIDE_SPACE.search(text):
        text = WIDE_SPACE.sub(" ", text)
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.cumsum(lengths)
    if not text.isascii():
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ends = letters[ends]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = data > 32
    # A word also begins where a part does.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = ends[:-1]
    begins[cuts] = inside[cuts]
    stops = inside[:-1] & ~inside[1:]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, np.append(0, ends))
    counted = np.diff(first).astype(np.float64)
    if not text.isascii() and LETTER.search(text):
        places = np.append(0, np.cumsum(lengths))
        counted = np.array([_words(" ".join(text[a:b].split())) if n else 0 for a, b, n in zip(places, places[1:], counted)])
    return Hasher(data).stretches(starts, np.flatnonzero(stops) + 1), first, counted


class Runs(NamedTuple):
    """The runs of several consecutive parts of a text: first part, number of parts, and a hash in two halves."""

    first: np.ndarray
    count: np.ndarray
    high: np.ndarray
    low: np.ndarray


def runs(text: str, lengths: Sequence[int], least: int, words: int) -> Runs:
    """The run from each part on that has words, as far as the text reaches."""
    hashes, first, counted = _words_in(text, np.asarray(lengths, np.int64)) if len(lengths) else (None, None, np.zeros(0))
    filled = np.flatnonzero(counted)
    if len(filled) < least:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)))
    done = np.append(0, np.cumsum(counted[filled]))
    ends = np.maximum(np.searchsorted(done, done[:-1] + words), np.arange(len(filled)) + least)
    ends = ends[ends <= len(filled)]
    begun, last = filled[: len(ends)], filled[ends - 1]
    halves = [sequence_hashes(h, first[begun], first[last + 1]) for h in (hashes, scramble(hashes + np.uint64(1)))]
    return Runs(begun, last - begun + 1, *halves)


CUTS = "lengths array<int>, first array<int>, count array<int>, high array<long>, low array<long>, first_again array<int>, count_again array<int>"


def _cuts(docs: DataFrame, least: int, words: int) -> DataFrame:
    """For every row the lengths of its sentences, its different runs, and the runs that it has had before."""

    def one(text: str) -> list[np.ndarray]:
        lengths = np.fromiter(map(len, sentences(text)), np.int32)
        found = runs(text, lengths, least, words)
        _, new = np.unique(found.high, return_index=True)
        old = np.ones(len(found.high), bool)
        old[new] = False
        new = np.sort(new)
        plain = found.first.astype(np.int32), found.count.astype(np.int32)
        return [lengths, plain[0][new], plain[1][new], found.high[new].view(np.int64), found.low[new].view(np.int64), plain[0][old], plain[1][old]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in CUTS.split(", ")]
        for part, texts in text_slices(batches):
            columns = [pa.array(c, pa.list_(pa.from_numpy_dtype(c[0].dtype))) for c in zip(*(one(t or "") for t in texts))]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "version", "row")), *columns], names=["doc_id", "version", "row", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "version", F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, version long, row long, {CUTS}")


def remove_repeated_passages(docs: DataFrame, least: int = SENTENCES, words: int = WORDS, task_rows: int = 50_000) -> DataFrame:
    """doc_id, n_sentences, n_removed and the text that is left (``kept``) for every row.

    The first occurrence of a run is the one in the smallest doc_id, and there
    the earliest.  White space inside sentences does not count.  A null text
    counts as empty.  Rows that share an id are not compared with each other, and
    a row without an id stays whole.  A run with more than ``task_rows`` rows is
    compared with its first occurrence by several tasks.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    cut = settle(_cuts(docs.filter("doc_id is not null"), least, words), "sentence-runs")
    run = ["high", "low"]
    found = cut.select("doc_id", "row", F.explode(F.arrays_zip("first", "count", *run)).alias("r")).select("doc_id", "row", "r.*")
    seen = found.groupBy(*run).agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n"))
    again = settle(seen.filter("n > 1"), "repeated-runs")
    later = join_repeated(found, again, run, task_rows).filter("doc_id > owner")
    covered = later.groupBy("row").agg(F.collect_list("first").alias("first_later"), F.collect_list("count").alias("count_later"))
    text = ["doc_id", "version"]
    covered = cut.select(*text, "row").join(covered, "row").drop("row").dropDuplicates(text)
    known = cut.select(*text, "lengths", "first_again", "count_again").dropDuplicates(text).join(covered, text, "left")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = [(f"first_{c}", f"count_{c}") for c in ("again", "later")]
        for part, texts in text_slices(batches):
            total, removed, kept = [], [], []
            for i, text in enumerate(t or "" for t in texts):
                lengths = part.column("lengths")[i].values
                if lengths is None:
                    lengths = pa.array(map(len, sentences(text)), pa.int32())
                gone = np.zeros(len(lengths) + 1, np.int64)
                for first, count in spans:
                    if (starts := part.column(first)[i].values) is not None:
                        starts = starts.to_numpy()
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, starts + part.column(count)[i].values.to_numpy(), -1)
                gone = np.cumsum(gone[:-1]) > 0
                total.append(len(gone))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    places = [0, *np.cumsum(lengths.to_numpy()).tolist()]
                    text = "".join(text[places[i] : places[i + 1]] for i in np.flatnonzero(~gone).tolist())
                kept.append(text)
            columns = [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_sentences", "n_removed", "kept"])

    return docs.join(known, text, "left").mapInArrow(remove, f"doc_id {kind}, n_sentences long, n_removed long, kept string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    return remove_repeated_passages(documents(spark, data_dir))
