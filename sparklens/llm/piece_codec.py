"""Encoding to and decoding from the pieces of a SentencePiece model, by a batched Viterbi search.

Words of equal length advance together.  For each end position and each piece
length the hashes of the words' substrings are looked up in the sorted hashes of
the pieces; the best predecessor is chosen for all words at once and kept as a
back pointer.  In a unigram model a path is worth the sum of its pieces'
scores.  In a BPE model a path is worth something only if each piece may follow
the one before, which leaves the one path that merging would give.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparklens.llm.common import documents, text_slices
from sparklens.llm.string_hash import BASE, scramble

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# A word begins at a space mark that follows something else.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
INVERSE = pow(BASE, -1, 1 << 64)
# Each length of pieces has a table that tells from these upper bits of a hash whether it can be one.
UPPER_BITS = 20
SHIFT = np.uint64(64 - UPPER_BITS)
# Longer words are cut where no piece could cross.
LONG_WORD = 32
REMEMBERED = 300_000
PAIR_SLOTS = 1 << 21
# Fills the rows of words that have fewer pieces than others.
GONE = -2


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def _sums(letters: np.ndarray) -> np.ndarray:
    """Weighted sums of the letters before each place, a row for each place and a column for each word.

    The hash of any substring follows from the difference of two rows.
    """
    length = letters.shape[1]
    powers = np.cumprod(np.full(length, BASE, np.uint64)) if length else np.zeros(0, np.uint64)
    found = np.zeros((length + 1, len(letters)), np.uint64)
    np.cumsum(scramble((letters.T.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)) * powers[:, None], axis=0, out=found[1:])
    return found


def _letters(words: Sequence[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


class PieceCodec:
    """Encodes and decodes like the library for the model whose file content is given."""

    def __init__(self, model: bytes, unigram: bool = False):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_proto=model)
        size = self._library.get_piece_size()
        self.pieces = [self._library.id_to_piece(i) for i in range(size)]
        self.unigram = unigram
        self.unknown = self._library.unk_id()
        self._bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if self._library.is_byte(i)}
        self._plain = {
            p: i for i, p in enumerate(self.pieces)
            if not (self._library.is_byte(i) or self._library.is_control(i) or self._library.is_unknown(i))
        }
        self.scores = np.array([self._library.get_score(i) for i in range(size)])
        self._ranks = {p: -float(self.scores[i]) for p, i in self._plain.items()}
        by_length = defaultdict(list)
        for piece, i in self._plain.items():
            by_length[len(piece)].append((piece, i))
        self._keys = {}
        for length, entries in sorted(by_length.items()):
            keys = _sums(_letters([p for p, _ in entries]))[-1]
            order = np.argsort(keys)
            possible = np.zeros(1 << UPPER_BITS, bool)
            possible[keys >> SHIFT] = True
            self._keys[length] = keys[order], np.array([i for _, i in entries])[order], possible
        self._joined = {p[i : i + 2] for p in self._plain for i in range(len(p) - 1)}
        self._texts = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in self._bytes.items():
            self._texts[i] = bytes([byte])
        # The ids of words seen lately, as the bytes of 32-bit numbers.
        self._known: dict[str, bytes] = {}
        self._made: dict[str, tuple[str, str] | None] = {}
        # Whether merging leaves two pieces apart, for pairs seen lately: each pair has one slot.
        self._pairs, self._apart = np.full(PAIR_SLOTS, -1), np.zeros(PAIR_SLOTS, bool)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merging joins last to make this one; none if it makes others.

        The best scored neighbours merge first.  A character is its own two halves.
        """
        if piece not in self._made:
            parts, rank, last = list(piece), self._ranks.get, (piece, piece)
            seams = [rank(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            while seams and (best := min(seams)) < np.inf:
                at = seams.index(best)
                last = parts[at], parts[at + 1]
                parts[at : at + 2] = ["".join(last)]
                del seams[at]
                for i in range(max(at - 1, 0), min(at + 1, len(seams))):
                    seams[i] = rank(parts[i] + parts[i + 1], np.inf)
            self._made[piece] = None if seams else last
        return self._made[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging a text made of two pieces gives just these.

        The merges are taken back, the latest first.  The pieces do not stay apart
        if what then stands side by side would have merged before.
        """
        if not self._halves(left) or not self._halves(right):
            return False
        limit, rank = np.inf, self._ranks.get
        while (joined := rank(left + right)) is None or joined >= limit:
            made = [rank(p) if len(p) > 1 else -1 for p in (left, right)]
            if made == [-1, -1]:
                return True
            if made[0] > made[1]:
                limit, left = made[0], self._halves(left)[1]
            else:
                # Of equal merges the one further left comes first.
                limit, right = made[1] + 0.5, self._halves(right)[0]
        return False

    def _may_follow(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging gives just these two pieces; a last one of -1 is the start of the word or unknown."""
        wanted = (last + 1) * len(self.pieces) + piece
        slots = wanted * 0x9E3779B1 % PAIR_SLOTS
        allowed = self._apart[slots]
        new = np.flatnonzero(self._pairs[slots] != wanted)
        if len(new):
            pairs, where = np.unique(wanted[new], return_inverse=True)
            apart = np.zeros(len(pairs), bool)
            for n, pair in enumerate(pairs.tolist()):
                before, after = pair // len(self.pieces) - 1, self.pieces[pair % len(self.pieces)]
                apart[n] = self._halves(after) is not None if before < 0 else self._stay_apart(self.pieces[before], after)
            allowed[new] = apart[where]
            self._pairs[slots[new]], self._apart[slots[new]] = wanted[new], allowed[new]
        return allowed

    def _search(self, words: list[str]) -> list[bytes]:
        """The best pieces of words of equal length, as the bytes of their ids; -1 stands for a character that is no piece."""
        letters = _letters(words)
        count, length = letters.shape
        sums, inverse = _sums(letters), 1
        inverses = []
        for _ in range(length):
            inverses.append(np.uint64(inverse))
            inverse = inverse * INVERSE % (1 << 64)
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        reached = np.zeros((length + 1, count), bool)
        reached[0] = True
        last = np.full((length + 1, count), -1)
        back = np.zeros((length + 1, count), np.int64)
        low = self.scores.min() * 2 - 10
        for end in range(1, length + 1):
            for size in reversed([n for n in self._keys if n <= end]):
                start, (keys, ids, possible) = end - size, self._keys[size]
                # Merging gives one path only: where it is found, no other piece can end.
                rows = np.flatnonzero(reached[start] if self.unigram else reached[start] & ~reached[end])
                probe = (sums[end][rows] - sums[start][rows]) * inverses[start]
                fits = possible[probe >> SHIFT]
                rows, probe = rows[fits], probe[fits]
                at = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
                fits = keys[at] == probe
                rows, piece = rows[fits], ids[at[fits]]
                if not len(rows):
                    continue
                if not self.unigram:
                    allowed = self._may_follow(last[start][rows], piece)
                    rows, piece = rows[allowed], piece[allowed]
                value = best[start][rows] + (self.scores[piece] if self.unigram else 0)
                better = value > best[end][rows]
                rows, piece = rows[better], piece[better]
                best[end][rows], last[end][rows], back[end][rows], reached[end][rows] = value[better], piece, start, True
            # A character that no piece covers stands alone.
            lost = np.flatnonzero(~reached[end])
            lost = lost[[words[i][end - 1] not in self._plain for i in lost]] if len(lost) else lost
            best[end][lost], back[end][lost], reached[end][lost] = best[end - 1][lost] + low, end - 1, True
        # Follow the back pointers of all words together.
        ends, steps, every = np.full(count, length), [], np.arange(count)
        while ends.any():
            steps.append((np.where(ends > 0, last[ends, every], GONE), ends))
            ends = back[ends, every]
        path = np.stack([piece for piece, _ in reversed(steps)], axis=1)
        places = np.stack([end for _, end in reversed(steps)], axis=1)
        used = path != GONE
        flat, cuts = path[used].astype(np.int32).tobytes(), [0, *np.cumsum(4 * used.sum(axis=1)).tolist()]
        found = [flat[a:b] for a, b in zip(cuts, cuts[1:])]
        for row in np.flatnonzero((path == -1).any(axis=1)):
            found[row] = self._with_bytes(words[row], list(zip(path[row, used[row]].tolist(), places[row, used[row]].tolist())))
        return found

    def _parts(self, word: str) -> list[str]:
        """The word cut between characters that stand side by side in no piece, unknown ones kept together."""
        plain, joined = self._plain, self._joined
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined and (word[i - 1] in plain or word[i] in plain)]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _with_bytes(self, word: str, path: list[tuple[int, int]]) -> bytes:
        ids: list[int] = []
        for piece, end in path:
            if piece >= 0:
                ids.append(int(piece))
            elif self._bytes:
                ids += [self._bytes[b] for b in word[end - 1].encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [WORDS.findall(self._library.normalize(t)) if t else [] for t in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        found = [list(map(self._known.get, words)) for words in split]
        lacking = [i for i, ids in enumerate(found) if None in ids]
        new = {w for i in lacking for w, ids in zip(split[i], found[i]) if ids is None}
        long = {w: self._parts(w) for w in new if len(w) > LONG_WORD}
        by_length = defaultdict(list)
        for word in new.difference(long).union(p for parts in long.values() for p in parts if p not in self._known):
            by_length[len(word)].append(word)
        for words in by_length.values():
            self._known.update(zip(words, self._search(words)))
        for word, parts in long.items():
            self._known[word] = b"".join(map(self._known.__getitem__, parts))
        for i in lacking:
            found[i] = map(self._known.__getitem__, split[i])
        return [np.frombuffer(b"".join(ids), np.int32) for ids in found]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the pieces, without the space that encoding puts in front."""
        text = b"".join(map(self._texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_pieces, ids, ids_crc32 and whether decoding gives the text back (``lossless``), for every row.

    ``model`` is the path of a SentencePiece BPE model.  A null or empty text has
    no pieces; repeated rows are encoded each.
    """
    with open(model, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for part, texts in text_slices(batches):
            ids = codec.encode([t or "" for t in texts])
            lossless = [codec.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
            columns = [part.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32()))]
            columns += [pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()), pa.array(lossless, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_pieces", "ids", "ids_crc32", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_pieces long, ids array<int>, ids_crc32 long, lossless boolean")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding."""
    return encode_pieces(documents(spark, data_dir), model or model_path())
