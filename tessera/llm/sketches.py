"""Fast similarity sketches of sets, and their bands.

A MinHash signature of ``t`` coordinates normally hashes every element ``t``
times.  Here each round hashes every element once, to one bin and one value,
and a bin keeps its smallest value.  Values of a later round are larger than
those of an earlier one, so rounds can stop once every bin is filled: one or
two rounds for a large set.  Should a bin still be empty after ``t`` rounds,
another round puts all elements into that very bin, so every coordinate fills.
The share of equal coordinates of two sketches estimates the Jaccard
similarity of the sets, concentrated as for ``t`` independent hashes.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.hashing import mix

_ROUND_BITS = np.uint64(10)


def _round_seeds(bins: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 2 * bins, dtype=np.uint64)


def sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """Sketch one non-empty set of 64-bit hashes into ``bins`` coordinates."""
    seeds = _round_seeds_of(bins)
    full = np.uint64(2**64 - 1)
    coordinates = np.full(bins, full)
    done = 0
    while done < bins:
        rounds = min(bins - done, max(1, -(-2 * bins // len(elements))))
        hashed = mix(elements[None, :] ^ seeds[done:done + rounds, None])
        at = ((hashed & np.uint64(0xFFFFFFFF)) * np.uint64(bins)) >> np.uint64(32)
        order = np.arange(done, done + rounds, dtype=np.uint64)[:, None]
        values = (order << (np.uint64(64) - _ROUND_BITS)) | (hashed >> _ROUND_BITS)
        np.minimum.at(coordinates, at.ravel().astype(np.int64), values.ravel())
        done += rounds
        if coordinates.max() != full:
            return coordinates
    for empty in np.flatnonzero(coordinates == full):
        lowest = mix(elements ^ seeds[bins + empty]).min() >> _ROUND_BITS
        coordinates[empty] = (np.uint64(bins + empty) << (np.uint64(64) - _ROUND_BITS)) | lowest
    return coordinates


_seeds: dict[int, np.ndarray] = {}


def _round_seeds_of(bins: int) -> np.ndarray:
    if bins not in _seeds:
        if 2 * bins > 1 << int(_ROUND_BITS):
            raise ValueError(f"at most {1 << int(_ROUND_BITS) - 1} bins")
        _seeds[bins] = _round_seeds(bins)
    return _seeds[bins]


def bands(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each group of ``rows`` consecutive coordinates."""
    grouped = coordinates.reshape(-1, rows)
    keys = np.arange(len(grouped), dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, row])
    return keys
