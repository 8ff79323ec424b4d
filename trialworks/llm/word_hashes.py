"""Hashes of words and word n-grams for whole Arrow batches, computed with numpy.

A word is a run of characters other than ASCII white space (space and the
characters 9 to 13).  Because those are single bytes in UTF-8, words are found
and hashed on the bytes of a batch at once, without a Python string per word.
Nothing is cut off: a slice always holds whole texts, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a finaliser; one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``size`` bytes of text; a longer text is a piece of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = (np.cumsum(lengths) - lengths) // size
        cuts = np.flatnonzero(np.diff(piece, prepend=-1))
        for begin, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)


def words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each text (null: none).

    ``lower`` turns A to Z into a to z first.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][offsets[:-1] < len(data)]
    first[starts_text] = inside[starts_text]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    counts = np.diff(np.searchsorted(begins, offsets))
    letters = data[inside]
    at = np.cumsum(inside)[begins] - 1
    sizes = np.diff(at, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(at, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    values = ((_LOWER[letters] if lower else letters).astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(values, at)), counts


def ngrams(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and their number in each text.

    A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    if not len(hashes):
        return hashes, counts
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(hashes))
    total = hashes * _ODD[0]
    for k in range(1, n):
        there = at + k < ends
        total[there] += hashes[at[there] + k] * _ODD[k]
    begins = np.repeat(np.cumsum(counts) - counts, counts)
    return mix(total[(at + n <= ends) | (at == begins)]), np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))


class RollingHashes:
    """Hashes of all stretches of ``values``, from sums over its beginnings."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE)))
        self._back = np.cumprod(np.append(np.uint64(1), np.full(n, pow(int(_BASE), -1, 1 << 64), np.uint64)))
        self._sums = np.append(np.uint64(0), np.cumsum((values + np.uint64(1)) * powers[:n]))

    def all(self, length: int) -> np.ndarray:
        """One hash for each place where ``length`` values begin."""
        many = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:many]) * self._back[:many])

    def _at(self, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self._sums[begin + length] - self._sums[begin]) * self._back[begin]

    def common(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many values in a row are equal from the places ``one`` and ``other`` on, ``most`` at most."""
        equal = np.zeros(len(one), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = equal + (1 << bit)
            tried = np.minimum(longer, most)
            equal = np.where((longer <= most) & (self._at(one, tried) == self._at(other, tried)), longer, equal)
        return equal
