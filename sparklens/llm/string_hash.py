"""Hashes of many overlapping strings of one text at once, with numpy.

Sums of byte values times powers of an odd number, taken from the start of the
text, give the hash of any stretch as a difference; 64-bit arithmetic wraps.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_values = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _room(n: int) -> None:
    global _powers, _inverses
    if n > len(_powers):
        size = max(n, 2 * len(_powers), 1 << 16)
        for name, factor in (("_powers", BASE), ("_inverses", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


class Hasher:
    """Hashes of stretches of one text."""

    def __init__(self, data: bytes | np.ndarray):
        letters = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        _room(len(letters) + 1)
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_values[letters] * _powers[: len(letters)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self._sums) - 1

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` bytes, by its start."""
        n = max(0, len(self) - length + 1)
        found = self._sums[length : length + n] - self._sums[:n]
        found *= _inverses[:n]
        return scramble(found)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * _inverses[starts])


def sequence_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch of a sequence that is given by the hashes of its items."""
    _room(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _powers[: len(items)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * _inverses[starts])


def word_run_hashes(text: str, words: int) -> np.ndarray:
    """Hashes of every run of ``words`` words of the lower-cased text, in order.

    A text with fewer words is a single run; one without words has none.
    """
    data = np.frombuffer(text.lower().encode(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data > 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    each = Hasher(data).stretches(starts, ends)
    runs = max(1, len(each) - words + 1)
    found = np.zeros(runs, np.uint64)
    for i in range(min(words, len(each))):
        found = found * np.uint64(BASE) + each[i : i + runs]
    return scramble(found)
