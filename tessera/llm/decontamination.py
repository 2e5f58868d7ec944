"""Benchmark items that occur inside training documents.

An item of a few dozen words can hide in a document of any length, where whole
texts have next to no similarity.  So items are partitioned by size, and each
size class looks at stretches of text that are at most a few times as long as
its items.  MinHash signatures of such stretches meet the items' signatures:
one equal coordinate makes a candidate.  Each candidate is verified by exact
containment, the share of the item's shingles that the whole document has.

Items reach the tasks in blocks of bounded size, and documents are never
shuffled, so neither a large benchmark nor a passage that a third of all
documents share changes the plan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import NOT_ALPHANUMERIC, find_words, lower_ascii, shingles, text_bytes, text_groups
from tessera.llm.storage import written
from tessera.llm.tokenization import column

# Coordinates of a signature.  At the threshold an item's stretch has at least a
# similarity of 0.19 with it, so all coordinates differ once in 25,000 times.
COORDINATES = 48
_FACTORS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
# Shingles of the items that one pass over the documents looks for.
BLOCK_SHINGLES = 4_000_000
_PART = 1 << 15


def _words(content: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, _, firsts = find_words(lower_ascii(content), places, NOT_ALPHANUMERIC)
    return words, firsts


def _item_sets(size: int):
    """Distinct shingles of each item.  An item of fewer words is one shingle as
    long as itself; ``words`` is the length of an item's shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, firsts = _words(*text_bytes(column(batch, "text")))
            lengths = np.minimum(np.diff(firsts), size)
            sets = [np.unique(shingles(words[a:b], np.array([0, b - a]), max(1, int(length)))[0])
                    for a, b, length in zip(firsts[:-1], firsts[1:], lengths)]
            yield pa.RecordBatch.from_arrays(
                [column(batch, "item_id"), pa.array(lengths, pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([x.tobytes() for x in sets], pa.binary())], ["item_id", "words", "n", "shingles"])
    return run


class ItemIndex:
    """Signatures of one block of items by size class, and which items have each shingle."""

    def __init__(self, ids: list[int | None], sets: list[np.ndarray]):
        self.ids, self.sizes = ids, np.array([len(elements) for elements in sets], np.int64)
        found = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(found, kind="stable")
        self.shingles = found[order]
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        classes = defaultdict(list)
        for elements in sets:
            # Class c has items of 2**(c - 1) to 2**c - 1 shingles.
            classes[len(elements).bit_length()].append((elements[None, :] * _FACTORS[:, None]).min(axis=1))
        self.levels = {}
        for level, signatures in sorted(classes.items()):
            # Items with a common passage share coordinates, which are looked for once.
            keys = np.unique(np.concatenate(signatures))
            shift = np.uint64(64 - min(26, max(12, (64 * len(keys)).bit_length())))
            seen = np.zeros(1 << (64 - int(shift)), bool)
            seen[(keys * _SPREAD) >> shift] = True
            self.levels[level] = keys, seen, shift

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches (from, to) of ``hashes`` that may hold an item."""
        top = max(self.levels, default=0)
        step = max(_PART, 4 << top)
        for low in range(0, len(hashes) if self.levels else 0, step):
            # Neighbouring parts overlap by one stretch of the largest class.
            part = hashes[low:low + step + (2 << top)]
            padded = np.full(-(-len(part) >> top) << top, np.uint64(2**64 - 1))
            for factor in _FACTORS:
                padded[:len(part)] = part * factor
                lowest = padded
                for level in range(1, top + 1):
                    lowest = np.minimum(lowest[::2], lowest[1::2])
                    if level in self.levels:
                        yield from self._met(lowest, level, low)

    def _met(self, lowest: np.ndarray, level: int, base: int) -> Iterator[tuple[int, int]]:
        keys, seen, shift = self.levels[level]
        stretches = np.append(np.minimum(lowest[:-1], lowest[1:]), lowest[-1])
        at = np.flatnonzero(seen[(stretches * _SPREAD) >> shift])
        if len(at):
            place = np.minimum(np.searchsorted(keys, stretches[at]), len(keys) - 1)
            for stretch in at[keys[place] == stretches[at]].tolist():
                yield base + (stretch << level), base + (stretch + 2 << level)

    def shared(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items that have any of the distinct shingles ``own``, and how many."""
        low, high = np.searchsorted(self.shingles, own), np.searchsorted(self.shingles, own, "right")
        counts = high - low
        return np.unique(self.owners[np.repeat(high - np.cumsum(counts), counts) + np.arange(counts.sum())], return_counts=True)


def _found(texts: pa.Array, indexes: dict[int, ItemIndex], size: int, percent: int) -> list[tuple]:
    """Search texts for items with shingles of each length: position of the text,
    item, shingles in common and shingles of the item.  Shingles shorter than
    ``size`` are whole items, so meeting one is finding the item."""
    content, places = text_bytes(texts)
    found = []
    for low, high in text_groups(places):
        words, word_firsts = _words(content[places[low]:places[high]], places[low:high + 1] - places[low])
        for length, index in indexes.items():
            hashes, firsts = shingles(words, word_firsts, length)
            rows = set()
            if length < size:
                rows.update((np.searchsorted(firsts, np.flatnonzero(np.isin(hashes, index.shingles)), "right") - 1).tolist())
            else:
                for start, end in set(index.candidates(hashes)):
                    rows.update(range(int(np.searchsorted(firsts, start, "right")) - 1, int(np.searchsorted(firsts, end))))
            for row in sorted(row for row in rows if row < high - low):
                items, common = index.shared(np.unique(hashes[firsts[row]:firsts[row + 1]]))
                enough = 100 * common >= percent * index.sizes[items]
                found += [(low + row, index.ids[item], n, index.sizes[item])
                          for item, n in zip(items[enough].tolist(), common[enough].tolist())]
    return found


def _search(indexes: dict[int, ItemIndex], size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _found(column(batch, "text"), indexes, size, percent)
            rows, items, common, sizes = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                 pa.array(common, pa.int64()), pa.array(sizes, pa.int64())],
                ["doc_id", "item_id", "n_shared", "n_item_shingles"])
    return run


def _without_found(indexes: dict[int, ItemIndex], size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), bool)
            clean[[row for row, *_ in _found(column(batch, "text"), indexes, size, percent)]] = False
            yield batch.filter(pa.array(clean))
    return run


def _item_blocks(benchmark: DataFrame, size: int) -> Iterator[tuple[dict[int, ItemIndex], bool]]:
    """The items in blocks of bounded size, indexed by the length of their
    shingles, and whether there are several blocks."""
    items = written(benchmark.select(F.col("item_id").cast("long"), "text")
                    .mapInArrow(_item_sets(size), "item_id long, words long, n long, shingles binary").where("n > 0"),
                    "benchmark-items")
    total = items.agg(F.sum("n")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_SHINGLES))
    for block in range(blocks):
        lengths = defaultdict(lambda: ([], []))
        for row in items.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).collect():
            ids, sets = lengths[row["words"]]
            ids.append(row["item_id"])
            sets.append(np.frombuffer(row["shingles"], np.uint64))
        if lengths:
            yield {length: ItemIndex(*block_items) for length, block_items in lengths.items()}, blocks > 1


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Every document that holds ``percent`` of an item's shingles, with the item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``n_shared`` and ``n_item_shingles``.  Words are runs of letters and digits;
    only A to Z are lower-cased.  An item with fewer words than a shingle is found
    wherever its whole word sequence occurs; one without words never is.  Null
    texts count as empty.  Repeated rows match as often as they occur.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, n_shared long, n_item_shingles long"
    found = []
    for indexes, several in _item_blocks(benchmark, shingle_words):
        matches = texts.mapInArrow(_search(indexes, shingle_words, percent), schema)
        # With several blocks each is searched for at once, so only one is held at a time.
        found.append(written(matches, "benchmark-block") if several else matches)
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that hold a benchmark item.  Each row is judged by
    its own text, whatever its doc_id."""
    for indexes, several in _item_blocks(benchmark, shingle_words):
        documents = documents.mapInArrow(_without_found(indexes, shingle_words, percent), documents.schema)
        if several:
            documents = written(documents, "without-benchmark-block")
    return documents
