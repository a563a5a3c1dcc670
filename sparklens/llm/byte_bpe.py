"""Byte-level BPE vocabularies: reading the tokenizer file and splitting text into words.

The words a text is split into are encoded independently of each other, so
everything known about a word can be stored and used again for later texts.
"""

from __future__ import annotations

import json
import os
import re
import sys
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import regex

VOCABULARY = "byte_bpe_50k.json"

# The split of the byte-level pre-tokenizer: contractions, then letters, digits
# or other signs with at most one space before them, then white space.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# The same split in the faster built-in syntax, for texts in which letters and
# decimal digits are the only word characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PLAIN_WORDS = (
    r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+"
    rf"| ?(?:[^{SPACE}\w]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

# Words remembered at once in a task; beyond it the store starts anew.
REMEMBERED = 400_000


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself where printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _other_word_characters() -> frozenset[str]:
    """Characters that the two syntaxes class differently, such as fractions and Roman numerals."""
    signs = "".join(map(chr, range(sys.maxunicode + 1)))
    letters = {*re.findall(r"[^\W\d_]", signs)} ^ {*regex.findall(r"\p{L}", signs)}
    digits = {*re.findall(r"\d", signs)} ^ {*regex.findall(r"\p{N}", signs)}
    return frozenset(letters | digits)


class ByteVocabulary:
    """Tokens, merge order, special strings and word split of a byte-level BPE tokenizer file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        split = model["pre_tokenizer"]
        if model["model"]["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or model["normalizer"]:
            raise ValueError("a byte-level BPE file without normalizer and prefix space is needed")
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        as_bytes = {t: bytes(letters[c] for c in t) for t in model["model"]["vocab"] if t not in self.special}
        self.ids = {b: model["model"]["vocab"][t] for t, b in as_bytes.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.merges = {(as_bytes[a], as_bytes[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._any_words = regex.compile(WORDS).findall
        self._plain_words = re.compile(PLAIN_WORDS).findall
        self._odd = _other_word_characters()
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(names) + ")") if names else None

    def find_words(self, text: str) -> list[str]:
        """The words that the tokenizer encodes one by one; joined they give the text."""
        return self._plain_words(text) if text.isascii() or self._odd.isdisjoint(text) else self._any_words(text)

    def parts(self, text: str) -> list[str]:
        """The text cut at special strings: ordinary parts at even places, special ones between."""
        if self._special is None or not any(s in text for s in self.special):
            return [text]
        return self._special.split(text)


class WordStore:
    """Numbers for each known word, laid end to end, so that whole texts are looked up at once.

    ``describe`` gives the numbers of each of a list of words that are new.
    """

    def __init__(self, describe):
        self._describe = describe
        self._clear()

    def _clear(self) -> None:
        self._index: dict[str, int] = {}
        self._values = np.zeros(1 << 16, np.int32)
        self._ends = np.zeros(1 << 14, np.int64)

    def _learn(self, new: list[str]) -> None:
        lists = self._describe(new)
        known = len(self._index)
        used = int(self._ends[known])
        flat = np.fromiter(chain.from_iterable(lists), np.int32)
        self._values = _room(self._values, used + len(flat))
        self._values[used : used + len(flat)] = flat
        self._ends = _room(self._ends, known + len(new) + 1)
        self._ends[known + 1 : known + len(new) + 1] = used + np.cumsum([len(x) for x in lists])
        self._index.update(zip(new, range(known, known + len(new))))

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all the words in order, and how many belong to each word."""
        if len(self._index) > REMEMBERED:
            self._clear()
        at = np.fromiter(map(self._index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            self._learn(list(dict.fromkeys(words[i] for i in missing)))
            at[missing] = [self._index[words[i]] for i in missing]
        first = self._ends[at]
        sizes = self._ends[at + 1] - first
        done = np.cumsum(sizes)
        place = np.repeat(first - (done - sizes), sizes)
        place += np.arange(len(place))
        return self._values[place], sizes


def _room(values: np.ndarray, needed: int) -> np.ndarray:
    if needed <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(needed, 2 * len(values)) - len(values), values.dtype)])
