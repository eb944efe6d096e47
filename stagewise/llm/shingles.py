"""Hashed word shingles and their one-permutation sketches.

A slice of texts is hashed at once: prefix sums of a polynomial over all bytes
give every word's hash by one subtraction, and neighbouring words are
combined to shingles. Nothing but the final sort is done text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: One-permutation hashing: a shingle's upper bits choose its bin, the rest is its value there.
BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Bytes that are hashed at once; a longer text is hashed alone.
SLICE_BYTES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of an odd number, modulo 2^64."""
    found = _POWERS.get(base)
    if found is None or len(found) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        found = _POWERS[base] = np.multiply.accumulate(steps)
    return found[:size]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of ``data``, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[starts]
    return mixed((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    taken, size = [], 0
    for text in texts:
        if taken and size + len(text) > SLICE_BYTES:
            yield taken
            taken, size = [], 0
        taken.append(text)
        size += len(text)
    if taken:
        yield taken


def word_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of one slice of texts after the other, and how many come up to each text's end.

    Words are runs without ASCII white space, A to Z in lower case.
    """
    for part in _slices([text.encode() for text in texts]):
        data = _LOWER[np.frombuffer(b" ".join(part) + b" ", np.uint8)]
        edges = np.diff(_SPACE[data].astype(np.int8), prepend=np.int8(1))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        stops = np.cumsum([len(text) + 1 for text in part])
        yield _hashes(data, starts, ends), np.searchsorted(starts, stops)


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    Words are those of ``word_hashes``. A text with fewer words is one shingle, a
    text without words has none.
    """
    for hashes, bounds in word_hashes(texts):
        wide = np.zeros_like(hashes)
        for k in range(min(words, len(hashes))):
            wide[: len(hashes) - k] += hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        wide = mixed(wide)
        first = 0
        for last in bounds.tolist():
            if last - first >= words:
                yield np.unique(wide[first : last - words + 1])
            elif last > first:
                own = hashes[first:last] * _powers(_BASE, last - first + 1)[1:]
                yield mixed(own.sum(keepdims=True) + np.uint64(last - first))
            else:
                yield np.empty(0, np.uint64)
            first = last


def _donor_ranks() -> np.ndarray:
    """For each bin, the place of every bin in its own order, which it leads itself."""
    drawn = mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)
    np.fill_diagonal(drawn, 0)
    return drawn.argsort(1).argsort(1)


_RANKS = _donor_ranks()


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least shingle of each bin; an empty bin takes that of the first filled one in its own order.

    Each empty bin so draws its donor independently, which is optimal
    densification: bins of two texts agree as often as their sets are similar.
    """
    place = (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    filled, first = np.unique(place, return_index=True)
    if len(filled) == BINS:
        return shingles[first]
    return shingles[first[_RANKS[:, filled].argmin(1)]]


@dataclass(frozen=True)
class Bands:
    """How a sketch is dealt out over buckets: ``count`` bands of ``rows`` bins."""

    count: int = 25
    rows: int = 5

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """One signed 64-bit bucket number for each band."""
        bins = sketch(shingles)[: self.count * self.rows].reshape(self.count, self.rows)
        rows = mixed(bins + np.arange(1, self.rows + 1, dtype=np.uint64))
        return mixed(rows.sum(1) + np.arange(self.count, dtype=np.uint64)).view(np.int64)
