"""How much the sources of a language differ in their words.

Every source gives each term a share, and two sources diverge by the chi-square
distance of their shares, summed over all terms.  All pairs of sources over all
terms make a cube: source by source by term.  It is cut along all three axes, so
a task owns a block of sources, another block of sources and a block of terms.
It receives just those slices, replicated to every cell that needs them, and
returns what its terms add to each pair.  Sums along the term axis finish the
pairs.  Neither many sources nor many terms make a cell larger.

Shares are whole billionths and all arithmetic is exact, so results do not depend
on how the cube is cut.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import written
from tessera.llm.tokenization import column
from tessera.operators.joins import broadcast_if_small

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
# Sources and terms in a block, about.
SOURCE_BLOCK = 64
TERM_BLOCK = 4096
# Terms that a task counts before it passes their counts on.
REMEMBERED = 500_000
_SLICE_BYTES = 1 << 20
# Lower-cases A to Z and turns all of ASCII that is no letter into spaces.
_TERM_BYTES = bytes(i if i >= 128 or chr(i).islower() else i + 32 if chr(i).isupper() else 32 for i in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in reading order, in parts of bounded size."""
    at = 0
    while at < len(text):
        part = text[at:at + _SLICE_BYTES].translate(_TERM_BYTES)
        at += len(part)
        while at < len(text) and not part.endswith(b" "):
            more = text[at:at + 4096].translate(_TERM_BYTES)
            more = more[:more.find(b" ") + 1] or more
            part, at = part + more, at + len(more)
        yield part.split()


def _passed_on(counts: dict[tuple, Counter], documents: dict[tuple, Counter]) -> pa.RecordBatch:
    rows = [(*group, term, n, documents[group][term]) for group, own in counts.items() for term, n in own.items()]
    kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                      ["lang", "source", "term", "n", "documents"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents, known = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        groups = zip(column(batch, "lang").to_pylist(), column(batch, "source").to_pylist())
        for group, text in zip(groups, column(batch, "text")):
            own, distinct = counts[group], set()
            known -= len(own)
            for terms in _terms(text.as_py()):
                own.update(terms)
                distinct.update(terms)
            documents[group].update(distinct)
            known += len(own)
            if known > REMEMBERED:
                yield _passed_on(counts, documents)
                counts, documents, known = defaultdict(Counter), defaultdict(Counter), 0
    yield _passed_on(counts, documents)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The share of a term in whole billionths, rounded down, plus one.  Each term
    counts two more than it occurs."""
    return (F.lit(1) + F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                                       F.greatest(total + 2 * terms, F.lit(1)))).cast("long")


def _chi_square(one: str, two: str) -> Column:
    return F.expr(f"(({one} - {two}) * ({one} - {two})) div ({one} + {two})")


class SourceTerms:
    """Term counts of the sources of each language.

    ``terms``: one row for each source and term that it has, of the terms that at
    least ``least_documents`` documents of the language have, with the source's
    ``share`` and the language's ``typical`` share.  ``sources``: one row for each
    source of each language, with the share of an absent term and the number of
    terms of the language."""

    def __init__(self, documents: DataFrame, least_documents: int):
        known = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")],
                                 F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        counts = (known.mapInArrow(_count_terms, "lang string, source string, term binary, n long, documents long")
                  .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
                  .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
        counts = written(counts, "term-counts")
        kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
                .where(F.col("documents") >= least_documents).drop("documents"))
        self.kept = written(kept, "kept-terms")
        present = written(counts.join(self.kept, ["lang", "term"]).drop("documents"), "source-terms")
        languages = self.kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
        sizes = present.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        sources = (known.select("lang", "source").distinct().join(languages, "lang", "left")
                   .join(sizes, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"]))
        self.sources = written(sources.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
        self.terms = written(
            present.join(broadcast_if_small(self.sources), ["lang", "source"])
            .select("lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                    _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("typical")), "shares")


def _cell(group: pa.Table) -> pa.Table:
    """What one block of terms adds to the divergence of each pair of sources.

    Rows without a term describe a source: the share of a term that it lacks, and
    in ``terms`` how many terms the block has."""
    sources = group.filter(pc.is_null(group["term"]))
    rows = group.filter(pc.is_valid(group["term"]))
    terms = rows["term"].combine_chunks().dictionary_encode()
    absent, block = sources["share"].to_numpy(), sources["block"].to_numpy()
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(rows["source"], sources["source"].combine_chunks()).to_numpy(), terms.indices.to_numpy()] = rows["share"].to_numpy()
    unseen = sources["terms"][0].as_py() - len(terms.dictionary)
    one_block = group["low"][0] == group["high"][0]
    firsts, seconds, values = [], [], []
    for first in range(len(block)):
        others = np.arange(first + 1, len(block))
        if not one_block:
            others = others[block[others] != block[first]]
        seen = ((shares[first] - shares[others])**2 // (shares[first] + shares[others])).sum(axis=1)
        values.append(seen + unseen * ((absent[first] - absent[others])**2 // (absent[first] + absent[others])))
        firsts.append(np.full(len(others), first))
        seconds.append(others)
    firsts, seconds, values = (np.concatenate(parts) for parts in (firsts, seconds, values))
    return pa.table({"lang": group["lang"].combine_chunks().take(np.zeros(2 * len(values), np.int64)),
                     "source": sources["source"].combine_chunks().take(np.append(firsts, seconds)),
                     "item": sources["source"].combine_chunks().take(np.append(seconds, firsts)),
                     "value": np.append(values, values)})


def pair_divergences(counted: SourceTerms) -> DataFrame:
    """``lang``, ``source``, another source of the language as ``item``, and the
    ``value`` by which they diverge, for all ordered pairs."""
    cuts = broadcast_if_small(counted.sources.groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) / SOURCE_BLOCK).cast("int").alias("source_blocks"),
        F.greatest(F.ceil(F.max("terms") / TERM_BLOCK), F.lit(1)).cast("int").alias("term_blocks")))
    term_block = F.pmod(F.xxhash64("term"), "term_blocks").cast("int").alias("term_block")
    sizes = (counted.kept.join(cuts, "lang").select("lang", term_block)
             .groupBy("lang", "term_block").agg(F.count(F.lit(1)).alias("terms")))
    sources = (counted.sources.join(cuts, "lang")
               .select("lang", "source", "source_blocks", F.col("absent").alias("share"),
                       F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"))
               .join(sizes, ["lang", "term_block"], "left").fillna(0, ["terms"]).withColumn("term", F.lit(None).cast("string")))
    rows = (counted.terms.join(cuts, "lang")
            .select("lang", "source", "source_blocks", "share", term_block, F.lit(None).cast("long").alias("terms"), "term"))
    cells = (sources.unionByName(rows)
             .withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
             .select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "term_block",
                     "source", "block", "term", "share", "terms"))
    return (cells.groupBy("lang", "low", "high", "term_block")
            .applyInArrow(_cell, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def typical_terms(counted: SourceTerms, most: int) -> DataFrame:
    """For each source, the ``most`` terms that set it apart from its language by
    being more frequent: ``lang``, ``source``, ``item``, ``value``, ``rank``."""
    return (_ranked(counted.terms.where("share > typical")
                    .select("lang", "source", F.col("term").alias("item"), _chi_square("share", "typical").alias("value")))
            .where(F.col("rank") <= most))


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language differ most, and which terms make a source special.

    ``documents`` needs ``text``, ``lang`` and ``source``, whose nulls count as
    empty; other columns are ignored.  Terms are runs of letters from A to Z, which
    are lower-cased, and of characters beyond ASCII.  A language keeps the terms of
    at least ``least_documents`` of its documents.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, then
    by ``item``):

    * part ``pair``: every other source of the language, by divergence.  Sources
      without terms take part; where a language keeps no terms all values are 0;
    * part ``term``: up to ``top_terms`` terms that are more frequent in the source
      than in its language.

    Repeated rows count as often as they occur.  An empty table gives no rows.
    """
    counted = SourceTerms(documents, least_documents)
    columns = "lang", "source", "part", "item", "value", "rank"
    pairs = _ranked(pair_divergences(counted)).withColumn("part", F.lit("pair"))
    terms = typical_terms(counted, top_terms).withColumn("part", F.lit("term"))
    return pairs.select(*columns).union(terms.select(*columns))
