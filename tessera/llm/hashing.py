"""Vectorised word, shingle and n-gram hashing over Arrow text columns.

Texts reach Python as Arrow batches.  Working on their UTF-8 bytes with numpy
hashes every word of a batch without creating one Python object per word, and
long texts are read whole, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(int(_ODD), SLICE_BYTES + 1)
_INVERSES = _powers(pow(int(_ODD), -1, 2**64), SLICE_BYTES + 1)


def _powers_for(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size < len(_POWERS):
        return _POWERS, _INVERSES
    return _powers(int(_ODD), size + 1), _powers(pow(int(_ODD), -1, 2**64), size + 1)


def separators(characters: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


# Space and the control characters tab to carriage return.
WHITE_SPACE = separators(b" \t\n\v\f\r")
# Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = separators(bytes(i for i in range(128) if not chr(i).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text starts (one extra entry at
    the end).  A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, content = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    places = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    places = places.astype(np.int64)
    content = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    return content[places[0]:places[-1]], places - places[0]


def lower_ascii(content: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and leave every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[content]


def _slices(content: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into slices that end at a separator, so no word is cut."""
    low, size = 0, len(content)
    while low < size:
        high = min(size, low + SLICE_BYTES)
        while high < size and not breaks[content[high]]:
            found = np.flatnonzero(breaks[content[high:high + 4096]])
            high = min(size, high + (int(found[0]) if len(found) else 4096))
        yield low, high
        low = high


def find_words(content: np.ndarray, places: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word, a run of bytes that are no separators.

    Returns the hashes in reading order, the byte where each word starts, and
    for each text the position of its first word (one extra entry at the end).
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _slices(content, breaks):
        part = content[low:high]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = ~breaks[part]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cuts = places[np.searchsorted(places, low, "right"):np.searchsorted(places, high)] - low
        if len(cuts):
            first[cuts] = inside[cuts + 1]
            last[cuts - 1] = inside[cuts]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers, inverses = _powers_for(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * powers[:len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * inverses[begin]))
        starts.append(begin + low)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.searchsorted(starts, places)


def tile_hashes(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the parts into which ``starts`` cuts all of the bytes."""
    hashes = np.zeros(len(starts), np.uint64)
    ends = np.append(starts[1:], len(content))
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + SLICE_BYTES, "right")))
        part = content[starts[low]:ends[high - 1]]
        powers, inverses = _powers_for(len(part))
        begin = starts[low:high] - starts[low]
        hashes[low:high] = mix(np.add.reduceat(_BYTE_CODES[part] * powers[:len(part)], begin) * inverses[begin])
        low = high
    return hashes


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words of each text.

    A text with fewer words gives one shingle, its whole word sequence; a text
    without words gives none.  ``firsts`` is laid out as by ``find_words``;
    the second result has the same layout for the shingles.
    """
    counts = np.diff(firsts)
    ends = np.repeat(firsts[1:], counts)
    at = np.arange(len(words))
    kept = (at + size <= ends) | (at == np.repeat(firsts[:-1], counts))
    at, ends = at[kept], ends[kept]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for step in range(size):
        total = total * _ODD + np.where(at + step < ends, padded[at + step], np.uint64(step + 1))
        total ^= total >> np.uint64(29)
    return mix(total), np.concatenate([[0], np.cumsum(kept)])[firsts]


def text_groups(places: np.ndarray, most_bytes: int = 8 * SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most ``most_bytes`` together; a
    longer text stands alone."""
    low, count = 0, len(places) - 1
    while low < count:
        high = max(low + 1, int(np.searchsorted(places, places[low] + most_bytes, "right")) - 1)
        yield low, high
        low = high
