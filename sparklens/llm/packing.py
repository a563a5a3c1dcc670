"""Packing documents into training sequences of a fixed length with little padding.

Every document is encoded and closed by an end token.  What fills whole windows
is cut off first; the rest, shorter than a window, is packed best-fit
decreasing: taken from the longest to the shortest, each rest goes into the
open window with the least room that still holds it.  A segment tree over the
possible amounts of room finds that window in a few steps.

Rests are dealt to shelves by a hash, each shelf being packed on its own.  The
number of shelves follows the number of rests, so a task holds a bounded
number of them, and only the last windows of a shelf stay partly empty.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from sparklens.llm.byte_bpe import ByteVocabulary, read_vocabulary, vocabulary_path
from sparklens.llm.common import documents, settle, text_slices

WINDOW = 2048
END_TOKEN = 1
RESTS_PER_SHELF = 20_000

# The byte-level split without steps back inside a run of letters, digits or signs.
FAST_WORDS = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|\s++$|\s+(?!\S)|\s++"
)
LONG_GAP = 5_000
LONG_SPACE = re.compile(rf"\s{{{LONG_GAP}}}")


class Encoder:
    """Token ids of whole texts, as the tokenizer of a byte-level BPE file gives them.

    The work is done by the faster of two libraries that read such vocabularies.
    It needs ids in the order of the merges, and gives up on very long runs of
    white space; texts with such a run go to the other library.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        vocabulary = ByteVocabulary(spec)
        ranked = [vocabulary.ids[a + b] for a, b in sorted(vocabulary.merges, key=vocabulary.merges.get)]
        if ranked != sorted(ranked):
            raise ValueError("token ids must follow the order of the merges")
        self._fast = Encoding(
            "corpus", pat_str=FAST_WORDS, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special
        )
        self._patient = Tokenizer.from_str(spec)

    def ids(self, text: str) -> np.ndarray:
        if len(text) > LONG_GAP and LONG_SPACE.search(text):
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


class OpenWindows:
    """Open windows by the room they have left; finds the one with the least room that suffices."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, window: int, room: int) -> None:
        self._with_room[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (window, room) of the tightest fit, or None when nothing fits."""
        count, node = self._count, needed + self._leaves
        if not count[node]:
            # Up until a right-hand neighbour holds windows, then down to its least room.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._with_room[room].pop(), room


def best_fit_decreasing(lengths: Sequence[int], size: int) -> tuple[list[int], list[int]]:
    """Window number and offset for each length; every length is from 1 to ``size``."""
    windows, offsets = [0] * len(lengths), [0] * len(lengths)
    free, opened = OpenWindows(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = free.take(lengths[i]) or (opened, size)
        opened += window == opened
        windows[i], offsets[i] = window, size - room
        if room > lengths[i]:
            free.put(window, room - lengths[i])
    return windows, offsets


def token_pieces(
    docs: DataFrame, vocabulary: str, window: int = WINDOW, end_token: int = END_TOKEN, keep_ids: bool = False
) -> DataFrame:
    """Every document encoded, closed by ``end_token`` and cut into full windows and a rest."""
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", ids array<int>" if keep_ids else ""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for part, texts in text_slices(batches):
            rows, starts, lengths, sums, totals, pieces = [], [], [], [], [], []
            for row, text in enumerate(texts):
                ids = np.append(encoder.ids(text or ""), np.uint32(end_token)).astype("<u4", copy=False)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(ids))
                    if keep_ids:
                        pieces.append(piece.astype(np.int32))
            columns = [part.column("doc_id").take(pa.array(rows, pa.int64()))]
            columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
            columns += [pa.array(pieces, pa.list_(pa.int32()))] if keep_ids else []
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(columns)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(
    docs: DataFrame,
    vocabulary: str,
    window: int = WINDOW,
    end_token: int = END_TOKEN,
    keep_ids: bool = False,
    rests_per_shelf: int = RESTS_PER_SHELF,
) -> DataFrame:
    """One row per piece of a document, with the sequence and the offset where it lies.

    Columns: doc_id, start (its document's tokens before it), length, ids_crc32,
    doc_tokens, sequence_id, offset, and the token ids with ``keep_ids``.  The
    pieces of a sequence follow each other without gaps from offset 0.  A null
    or empty text is its end token alone; repeated rows are packed each; an
    empty table gives no sequences.
    """
    pieces = settle(token_pieces(docs, vocabulary, window, end_token, keep_ids), "token-pieces")
    rests = pieces.filter(F.col("length") < window).count()
    shelves = max(1, -(-rests // rests_per_shelf))
    shelf = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shelves))
    dealt = pieces.withColumn("shelf", shelf)
    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def place(table: pa.Table) -> pa.Table:
        first = table.column("shelf")[0].as_py() << 32
        # The order must not depend on how the rows arrived.
        table = table.drop(["shelf"]).sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        windows, offsets = best_fit_decreasing(table.column("length").to_pylist(), window)
        added = [pa.array(np.array(windows, np.int64) + first), pa.array(offsets, pa.int64())]
        return pa.Table.from_arrays([*table.columns, *added], names=names)

    # Full windows need no company: each is a sequence of its own.
    whole = dealt.filter(F.col("length") == window).select(
        *pieces.columns,
        (F.lit(shelves << 32) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return dealt.filter(F.col("length") < window).groupBy("shelf").applyInArrow(place, schema).unionByName(whole)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(documents(spark, data_dir), vocabulary or vocabulary_path())
