"""Near-duplicate documents by fast similarity sketches.

Each distinct shingle set is sketched and its sketch cut into bands.  Sets that
share a band are compared by their full shingle sets, and the links that pass
join documents into groups.

Groups of copies can hold a large part of the corpus, so pairs are not listed
within a band.  Only a band of a few sets compares all of them.  In a larger one
every set is compared with one pivot, the set with the most company over all
its bands, which for a family of edited copies is their common origin.

A stray, a set unlike its pivot, can still be like another set of the band.  The
two then differ from the pivot in the same shingles: some that it lacks or some
that only it has.  So strays look for company by these differences, the rarest
first, and no further than a similar set could lack them all.  Sets that are in
one group by then need no further link between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import WHITE_SPACE, find_words, lower_ascii, mix, shingles, text_bytes, text_groups
from tessera.llm.sketches import bands, sketch
from tessera.llm.storage import written
from tessera.operators.components import connected_components

BINS = 144
# A band with at most so many sets compares all of them.
FEW = 8


def band_rows(percent: int, bins: int = BINS) -> int:
    """The longest bands that miss a pair right at the threshold less than once in 20,000 times."""
    chance = percent / 100
    fitting = [rows for rows in range(1, 17) if (1 - chance**rows) ** (bins // rows) < 1 / 20_000]
    return max(fitting, default=1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  Words are runs without
    white space; only A to Z are lower-cased."""
    content, places = text_bytes(texts)
    for low, high in text_groups(places):
        part = lower_ascii(content[places[low]:places[high]])
        words, _, firsts = find_words(part, places[low:high + 1] - places[low], WHITE_SPACE)
        hashes, firsts = shingles(words, firsts, size)
        for row in range(high - low):
            yield np.unique(hashes[firsts[row]:firsts[row + 1]])


def set_key(elements: np.ndarray) -> bytes:
    """128 bits that name a set whatever its order."""
    return (mix(elements).sum(dtype=np.uint64).tobytes()
            + mix(elements ^ np.uint64(0xD1B54A32D192ED03)).sum(dtype=np.uint64).tobytes())


def _fingerprints(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, banded = [], [], []
            for elements in shingle_sets(batch["text"], size):
                counts.append(len(elements))
                keys.append(set_key(elements) if len(elements) else None)
                banded.append(bands(sketch(elements, BINS)[:BINS // rows * rows], rows).view(np.int64)
                              if len(elements) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(banded, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "content", "bands"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for x in shingle_sets(batch["text"], size) if len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(x) for x in sets], pa.binary()),
                 pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["content", "shingles"])
    return run


def _candidates(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a < b`` of sets that share a key with few others, and each other
    set with the pivots of its keys (``content, pivot``)."""
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(keys.join(sizes, "key"), "shared-keys")
    few, many = shared.where(F.col("n") <= FEW), shared.where(F.col("n") > FEW)
    pairs = (few.select("key", F.col("content").alias("a"))
             .join(few.select("key", F.col("content").alias("b")), "key").where("a < b").select("a", "b").distinct())
    weights = shared.groupBy("content").agg(F.sum("n").alias("weight"))
    pivots = (many.join(weights, "content").groupBy("key")
              .agg(F.max(F.struct("weight", "content")).alias("top")).select("key", F.col("top.content").alias("pivot")))
    return pairs, many.join(pivots, "key").where("content != pivot").select("content", "pivot").distinct()


def _differences(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles (``keys``) that only one of set and pivot has, and whether
    they are too many for a link (``stray``)."""
    pivots = sets.select(F.col("content").alias("pivot"), F.col("shingles").alias("pivot_set"))
    both = (F.size("shingles") + F.size("pivot_set")).cast("long")
    return (spokes.join(sets, "content").join(pivots, "pivot")
            .select("content", "pivot", F.size("shingles").cast("long").alias("size"), both.alias("both"),
                    F.concat(F.array_except("shingles", "pivot_set"), F.array_except("pivot_set", "shingles")).alias("keys"))
            .withColumn("n_keys", F.size("keys").cast("long"))
            .withColumn("stray", F.col("n_keys") * (100 + percent) > F.col("both") * (100 - percent)))


def _groups(edges: DataFrame) -> DataFrame:
    """``content`` and ``component`` of all sets that edges ``a, b`` join."""
    edges = edges.select(F.col("a").alias("node"), F.col("b").alias("key")).union(edges.select("b", "b"))
    return connected_components(edges.select("node"), edges).withColumnRenamed("node", "content")


def _stray_pairs(differences: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of a stray and another set of the same pivot that may be
    similar and are not in one group yet.

    Similar sets differ in at most ``slack`` shingles.  So a stray shares all but
    ``slack`` of its keys with a similar set, which in turn shares more than
    ``percent / (100 + percent)`` of its own.  With keys in one order, two sets
    that share so many also share one among the first of each.  From their first
    common key on, both must have enough keys left."""
    families = differences.where("stray").select("pivot").distinct()
    entries = (differences.join(families, "pivot", "left_semi")
               .join(groups, "content", "left")
               .select("pivot", "content", F.coalesce("component", "content").alias("component"), "stray", "n_keys",
                       "size", F.expr(f"size * {100 - percent} div {percent}").alias("slack"), F.explode("keys").alias("key")))
    entries = written(entries, "differing-shingles")
    counts = (entries.groupBy("pivot", "key")
              .agg(F.count(F.lit(1)).alias("n"), (F.min("component") < F.max("component")).alias("apart")))
    rarest = Window.partitionBy("pivot", "content").orderBy("n", "key")
    ranked = (entries.join(counts, ["pivot", "key"]).withColumn("rank", F.row_number().over(rarest))
              .where("apart").drop("n", "apart"))
    ranked = written(ranked, "rarest-shingles")
    strays = ranked.where("stray and rank <= slack + 1").select("pivot", "key", "content", "component", "n_keys", "size", "rank")
    others = (ranked.where(f"rank <= n_keys - n_keys * {percent} div {100 + percent}")
              .select("pivot", "key", F.col("content").alias("other"), F.col("component").alias("other_component"),
                      F.col("n_keys").alias("other_keys"), F.col("size").alias("other_size"),
                      F.col("rank").alias("other_rank")))
    enough = f"""2 * {100 + percent} * (1 + least(n_keys - rank, other_keys - other_rank))
                 >= {100 + percent} * (n_keys + other_keys) - {100 - percent} * (size + other_size)"""
    return (strays.join(others, ["pivot", "key"])
            .where(f"component != other_component and {enough}")
            .select(F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b")).distinct())


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("content").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(common * (100 + percent) >= (F.size("a_set") + F.size("b_set")) * F.lit(percent).cast("long"))
            .select("a", "b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links reach) and ``kept`` (it is that document).
    A text with fewer words than a shingle is one shingle.  A null text, or one
    without words, has none, links with nothing and is kept.  Repeated rows are
    copies of each other and share all values.  A null doc_id joins its group
    but never names it, and is kept only where no row of the group has an id.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = written(texts.mapInArrow(_fingerprints(shingle_words, band_rows(percent)),
                                     "doc_id long, n_shingles long, content binary, bands array<long>"), "fingerprints")
    contents = (found.where("content is not null").groupBy("content")
                .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))
    contents = written(contents, "contents")
    pairs, spokes = _candidates(contents.select("content", F.explode("bands").alias("key")))
    pairs, spokes = written(pairs, "pairs"), written(spokes, "spokes")
    compared = (pairs.select(F.col("a").alias("content")).union(pairs.select("b"))
                .union(spokes.select("content")).union(spokes.select("pivot")).distinct())
    wanted = contents.join(compared, "content").select("first_id")
    sets = written(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
                   .mapInArrow(_full_sets(shingle_words), "content binary, shingles array<long>")
                   .dropDuplicates(["content"]), "shingle-sets")
    differences = written(_differences(spokes, sets, percent), "differences")
    links = _links(pairs, sets, percent).union(differences.where("not stray").select("content", "pivot"))
    grouped = _groups(written(links, "links"))
    further = written(_links(_stray_pairs(differences, grouped, percent), sets, percent), "further-links")
    grouped = _groups(grouped.toDF("a", "b").union(further))
    firsts = (grouped.join(contents.select("content", "first_id"), "content")
              .groupBy("component").agg(F.min("first_id").alias("least_id")))
    grouped = grouped.join(firsts, "component").select("content", "least_id")
    names = (contents.select("content", "first_id").join(grouped, "content", "left")
             .select("content", F.coalesce("least_id", "first_id").alias("component_id")))
    return (found.select("doc_id", "n_shingles", "content").join(names, "content", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the
    smallest doc_id.  Rows without a doc_id go by a hash of their text, behind all
    that have one.  Of different texts under one doc_id all stay if one does.  Of
    null texts and texts without words one stays for each doc_id."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    named = documents.select(F.struct("*").alias("document"), F.coalesce(F.col("doc_id").cast("long"), by_text).alias("doc_id"), "text")
    kept = near_duplicates(named, shingle_words, percent).where("kept").select("doc_id").distinct()
    return (named.withColumn("text", F.xxhash64("text")).join(kept, "doc_id", "left_semi")
            .dropDuplicates(["doc_id", "text"]).select("document.*"))
