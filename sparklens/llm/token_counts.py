"""Token counts of every prefix of a text, by dynamic programming over BPE merges.

A sequence of tokens is what BPE makes of their joined bytes exactly when each
neighbouring pair is what BPE makes of the two alone.  So the encoding of a
prefix is the encoding of a shorter prefix and one more token that may follow
its last one, and one pass gives the token count of every prefix.  With the
counts at hand, "how long is this text in tokens", "how many tokens has its
first half" and "how much of it fits into a budget" are look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.byte_bpe import REMEMBERED, ByteVocabulary, WordStore, read_vocabulary, vocabulary_path
from sparklens.llm.common import documents, text_slices

TOKEN_LIMIT = 512

# Rank of a merge that never happens.
ENDLESS = 1 << 30


class Stretch(dict):
    """The longest stretch before some place in a text that begins a token.

    Maps the next byte to the stretch after it and the tokens that end there,
    the longest first.  Entries are made when first asked for.
    """

    def __init__(self, letters: bytes, advance: Callable[[bytes], tuple[Stretch, tuple[bytes, ...]]]):
        super().__init__()
        self._letters, self._advance = letters, advance

    def __missing__(self, byte: int) -> tuple[Stretch, tuple[bytes, ...]]:
        found = self[byte] = self._advance(self._letters + bytes([byte]))
        return found


class PrefixCounter:
    """Counts the tokens of every prefix of a text, as the tokenizer would encode that prefix alone."""

    def __init__(self, spec: str):
        self.vocabulary = ByteVocabulary(spec)
        self._halves = {a + b: (a, b) for a, b in reversed(self.vocabulary.merges)}
        self._edges: tuple[dict, dict] = {}, {}
        self._reached: dict[bytes, bool] = {}
        self._beginnings = {t[:n] for t in self.vocabulary.ids for n in range(1, len(t) + 1)}
        self._stretches = {b"": Stretch(b"", self._advance)}
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        self._store = WordStore(lambda words: [self._word(w) for w in words])

    def _merged(self, data: bytes) -> list[bytes]:
        """The tokens of a few bytes, merging the earliest learned pair first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank = self.vocabulary.merges.get
        while len(parts) > 1:
            best, at = min((rank(pair, ENDLESS), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if best == ENDLESS:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that have stood at one end of ``token`` while it was merged, each with the
        rank of the merge that ended it; side 0 is the left end, 1 the right end."""
        found = self._edges[side].get(token)
        if found is None:
            part, rank, found = token, ENDLESS, []
            while True:
                found.append((part, rank))
                if len(part) == 1:
                    break
                halves = self._halves[part]
                part, rank = halves[side], self.vocabulary.merges[halves]
            found.reverse()
            self._edges[side][token] = found
        return found

    def _whole(self, token: bytes) -> bool:
        """Whether BPE makes this one token of its bytes."""
        found = self._reached.get(token)
        if found is None:
            found = self._reached[token] = self._merged(token) == [token]
        return found

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether BPE makes just these two tokens of their joined bytes.

        Merges happen in the order of their ranks, so the two stay apart unless
        at some time the parts at the seam merge before either is merged away.
        """
        if not last:
            return True
        rank = self.vocabulary.merges.get
        left, right = iter(self._edge(last, 1)), iter(self._edge(token, 0))
        (a, a_ends), (b, b_ends) = next(left), next(right)
        while True:
            seam = rank((a, b), ENDLESS)
            if seam < a_ends and seam <= b_ends and seam < ENDLESS:
                return False
            if a_ends <= b_ends:
                if a_ends == ENDLESS:
                    return True
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)

    def _advance(self, letters: bytes) -> tuple[Stretch, tuple[bytes, ...]]:
        while letters not in self._beginnings:
            letters = letters[1:]
        ends = (letters[i:] for i in range(len(letters)))
        tokens = tuple(t for t in ends if t in self.vocabulary.ids and self._whole(t))
        if letters not in self._stretches:
            self._stretches[letters] = Stretch(letters, self._advance)
        return self._stretches[letters], tokens

    def _byte_prefixes(self, data: bytes) -> list[int]:
        """Token counts of the first 0, 1, 2 ... bytes of a word."""
        apart, stretch = self._apart, self._stretches[b""]
        last, count = [b""], [0]
        for end, byte in enumerate(data, 1):
            stretch, tokens = stretch[byte]
            for token in tokens:
                start = end - len(token)
                pair = last[start], token
                follows = apart.get(pair)
                if follows is None:
                    follows = apart[pair] = self._follows(*pair)
                if follows:
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        if len(apart) > REMEMBERED:
            apart.clear()
        return count

    def _word(self, word: str) -> list[int]:
        """Token counts after each character of one word of the split."""
        if word[0] == "'" and len(word) > 1:
            # The start of a contraction is split differently from the whole.
            return [sum(self._byte_prefixes(w.encode())[-1] for w in self.vocabulary.find_words(word[:n])) for n in range(1, len(word) + 1)]
        data = word.encode()
        counts = self._byte_prefixes(data)[1:]
        if len(counts) == len(word):
            return counts
        # A character ends where the next byte does not continue it.
        return [n for n, following in zip(counts, data[1:] + b" ") if following & 0xC0 != 0x80]

    def _ordinary(self, text: str) -> np.ndarray:
        words = self.vocabulary.find_words(text)
        counts, sizes = self._store.look_up(words)
        if not len(counts):
            return counts.astype(np.int64)
        ends = np.cumsum(sizes)
        before = np.cumsum(counts[ends - 1]) - counts[ends - 1]
        total = counts + np.repeat(before, sizes)
        # A run of white space that ends the prefix is one word; inside the
        # text its last character belongs to the next word.
        for i in [i for i, word in enumerate(words[:-1]) if word.isspace()]:
            if words[i + 1][0].isspace():
                total[ends[i]] = before[i] + self._byte_prefixes((words[i] + words[i + 1][0]).encode())[-1]
        return total

    def counts(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """For each text, an array whose item n is the number of tokens of its first n characters."""
        for text in texts:
            parts = self.vocabulary.parts(text or "")
            done, pieces = 0, [np.zeros(1, np.int64)]
            for ordinary, special in zip_longest(parts[::2], parts[1::2]):
                # A special string is one token when complete, and ordinary text before.
                found = self._ordinary(ordinary + (special or ""))
                if special:
                    found[-1] = (found[len(ordinary) - 1] if ordinary else 0) + 1
                pieces.append(found + done)
                done = int(pieces[-1][-1]) if len(found) else done
            yield np.concatenate(pieces)


@lru_cache(maxsize=2)
def _counter(spec: str) -> PrefixCounter:
    return PrefixCounter(spec)


def longest_prefix(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    return int(np.flatnonzero(counts <= budget)[-1])


def prefix_token_counts(
    docs: DataFrame, vocabulary: str, budgets: Sequence[int] = (), keep_prefixes: bool = False
) -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens and, for each budget, the characters that fit into it.

    ``fits`` lists the length in characters of the longest prefix within each of
    ``budgets``; with ``keep_prefixes`` the column ``prefix_tokens`` holds the
    count after every character, starting with 0.  ``vocabulary`` is the path of
    a byte-level BPE file.  A null text counts as empty and has no tokens;
    repeated rows are counted each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, fits array<long>"
    schema += ", prefix_tokens array<int>" if keep_prefixes else ""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for part, texts in text_slices(batches):
            tokens, fits, prefixes = [], [], []
            for counts in counter.counts(texts):
                tokens.append(int(counts[-1]))
                fits.append([longest_prefix(counts, b) for b in budgets])
                if keep_prefixes:
                    prefixes.append(counts.astype(np.int32))
            size = pa.array([len((t or "").encode()) for t in texts], pa.int64())
            columns = [part.column("doc_id"), size, pa.array(tokens, pa.int64()), pa.array(fits, pa.list_(pa.int64()))]
            columns += [pa.array(prefixes, pa.list_(pa.int32()))] if keep_prefixes else []
            names = ["doc_id", "n_bytes", "n_tokens", "fits", "prefix_tokens"][: len(columns)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, whether they pass the limit, and how much text fits into it."""
    counted = prefix_token_counts(documents(spark, data_dir), vocabulary or vocabulary_path(), [TOKEN_LIMIT])
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        F.col("fits")[0].alias("chars_within_limit"),
    )
