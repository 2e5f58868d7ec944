"""Hamming distances of many 64-bit fingerprints at once.

Fingerprints are stored vertically: one row for each bit, in which a machine word
holds that bit of 64 fingerprints.  So one bitwise operation advances 64
distances.  Distances are kept as bitwise counters too, and a word is given up
as soon as all of its 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ALL = np.uint64(2**64 - 1)
# Words that are compared at once, and bits that all of them compare.  Behind
# these bits few words still hold a near fingerprint, and the others are dropped.
CELLS = 1 << 14
COMMON = 24


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    """One row for each fingerprint, one column for each bit from the lowest."""
    return np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


class BitPlanes:
    def __init__(self, fingerprints: np.ndarray):
        self.count = len(fingerprints)
        bits = np.ascontiguousarray(_bits(fingerprints).T)
        # All ones where a fingerprint has the bit, to compare it with a whole word.
        self.spread = np.uint64(0) - bits
        padded = np.pad(bits, ((0, 0), (0, -self.count % 64)))
        self.planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def close_pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of positions whose fingerprints differ in at most ``radius``
        bits, in parts.  Pairs of a position with itself are among them, and
        pairs within one word may appear both ways."""
        low = 0
        while low < self.count:
            skipped = low // 64
            high = min(self.count, low + max(1, CELLS // (self.planes.shape[1] - skipped)))
            yield self._close(low, high, skipped, radius)
            low = high

    def _close(self, low: int, high: int, skipped: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        planes, spread = self.planes[:, None, skipped:], self.spread[:, low:high, None]
        # The counters start so high that one difference beyond the radius makes them overflow.
        width = max(1, radius.bit_length())
        shape = high - low, planes.shape[2]
        counters = [np.full(shape, _ALL if (2**width - 1 - radius) >> i & 1 else 0, np.uint64) for i in range(width)]
        beyond = np.zeros(shape, np.uint64)
        for bit in range(0, COMMON, 2):
            _count(counters, beyond, planes[bit] ^ spread[bit], planes[bit + 1] ^ spread[bit + 1])
        rows, words = np.nonzero(beyond != _ALL)
        counters, beyond = [counter[rows, words] for counter in counters], beyond[rows, words]
        rows, words = rows + low, words + skipped
        for bit in range(COMMON, 64, 2):
            _count(counters, beyond, *(self.planes[b][words] ^ self.spread[b][rows] for b in (bit, bit + 1)))
            alive = np.flatnonzero(beyond != _ALL)
            rows, words, beyond = rows[alive], words[alive], beyond[alive]
            counters = [counter[alive] for counter in counters]
        cells, lanes = np.nonzero(_bits(~beyond))
        first, second = rows[cells], words[cells] * 64 + lanes
        return first[second < self.count], second[second < self.count]


def _count(counters: list[np.ndarray], beyond: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Add two bits to every counter, and mark those that overflow in ``beyond``."""
    half = counters[0] ^ one
    one &= counters[0]
    np.bitwise_xor(half, two, out=counters[0])
    half &= two
    half |= one
    for counter in counters[1:]:
        np.bitwise_and(counter, half, out=one)
        counter ^= half
        half, one = one, half
    beyond |= half


def joined(labels: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``labels`` after joining the groups of each pair of positions.  A group is
    labelled with its first position."""
    while True:
        low, high = np.minimum(labels[first], labels[second]), np.maximum(labels[first], labels[second])
        apart = low < high
        if not apart.any():
            return labels
        first, second = first[apart], second[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels != labels[labels]).any():
            labels = labels[labels]


def close_groups(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first position that links within ``radius`` reach."""
    labels = np.arange(len(fingerprints))
    for first, second in BitPlanes(fingerprints).close_pairs(radius):
        labels = joined(labels, first, second)
    return labels
