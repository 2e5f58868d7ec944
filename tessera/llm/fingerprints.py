"""Near-duplicate documents by similarity fingerprints.

A fingerprint has 64 bits.  Each is what most of a text's shingle hashes have
there, so like texts get fingerprints that differ in few bits.

Fingerprints are few compared with documents: copies share one.  To find all that
differ in at most ``radius`` bits, the 64 bits are cut into more than ``radius``
blocks.  Two such fingerprints agree in some of the blocks, so each choice of
blocks makes a table in which only fingerprints with equal chosen bits meet.
Those that meet are compared by bit planes.  A table group beyond a size is cut
into tiles, and each pair of tiles is a task of its own.  A task returns links
that connect what is near, not all near pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bit_planes import close_groups
from tessera.llm.storage import joined_names, written
from tessera.llm.tokenization import column
from tessera.operators.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Fingerprints that meet in one group of a table, on average, and in one tile at most, about.
GROUP = 1024
TILE = 32_768
_SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """The hash of every run of ``size`` words, in parts of bounded size.  Fewer
    words make one shingle, and no words none."""
    words, found, at = [], False, 0
    while at < len(text):
        space = _SPACE.search(text, at + _SLICE_BYTES)
        end = space.start() if space else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= size:
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum(lengths + 1) - 1
            begins, ends, joined = (ends - lengths).tolist(), ends[size - 1:].tolist(), b" ".join(words)
            yield np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begins, ends)), np.uint64, len(ends))
            del words[:len(words) - size + 1]
            found = True
    if words and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def fingerprint(text: bytes | None, size: int) -> int:
    """Each bit is 1 if it is set in over half of the shingle hashes."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text or b"", size):
        total += len(hashes)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(text.as_py(), size) for text in column(batch, "text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])
    return run


def table_masks(count: int, radius: int) -> list[int]:
    """The bits that fingerprints of one group have in common, for each table.

    Any two of ``count`` fingerprints that differ in at most ``radius`` bits agree
    in one of the masks.  There are more tables with longer masks the more
    fingerprints there are, so that groups stay about as large."""
    wanted = ceil(log2(max(1, count / GROUP)))
    if not wanted:
        return [0]
    blocks = radius + 1
    while 64 // blocks * (blocks - radius) < wanted:
        blocks += 1
    width = ceil(wanted / (blocks - radius))
    return [sum((2**width - 1) << (64 // blocks * block) for block in chosen)
            for chosen in combinations(range(blocks), blocks - radius)]


def _near_links(radius: int):
    def run(group: pa.Table) -> pa.Table:
        values = np.sort(group.column("fingerprint").to_numpy()).view(np.uint64)
        labels = close_groups(values, radius)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"node": values[linked].view(np.int64), "key": values[labels[linked]].view(np.int64)})
    return run


def _links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``node, key`` that connect all distinct fingerprints within ``radius``."""
    masks = np.array(table_masks(fingerprints.count(), radius), np.uint64).view(np.int64).tolist()
    entries = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("common"))
        for table, mask in enumerate(masks)])).alias("met")).select("fingerprint", "met.*")
    large = (entries.groupBy("table", "common").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE)
             .select("table", "common", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int")
    tiled = (entries.join(large, ["table", "common"], "left")
             .withColumn("own", F.coalesce(own, F.lit(0)))
             .withColumn("other", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("own")))))
             .select("table", "common", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"))
    return tiled.groupBy("table", "common", "low", "high").applyInArrow(_near_links(radius), "node long, key long")


def fingerprint_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (a long) and
    ``component_id``, the smallest doc_id that links reach.  Only A to Z are
    lower-cased, and words are what white space separates.  Null texts and texts
    without words have the fingerprint 0, which links like any other.  Repeated
    rows share all values.  A null doc_id joins its group but never names it.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = written(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long"), "fingerprints")
    distinct = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")),
                       "distinct-fingerprints")
    links = written(_links(distinct.select("fingerprint"), radius), "near-fingerprints")
    # Every group's own name is one of its nodes too.
    edges = links.union(links.select("key", F.col("key").alias("own"))).distinct()
    grouped = connected_components(edges.select("node"), edges).withColumnRenamed("node", "fingerprint")
    members = distinct.join(grouped, "fingerprint")
    names = members.join(members.groupBy("component").agg(F.min("first_id").alias("least_id")), "component")
    names = (distinct.join(names.select("fingerprint", "least_id"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"), "n"))
    return joined_names(found, names, "fingerprint")
