"""Language identification with language-bitmask n-gram filters.

One Bloom filter serves all languages.  Each slot holds a bit for every
language, so and-ing the slots of an n-gram gives all languages that contain
it at once.  A text's n-grams are counted by language, the counts are corrected
for the filter's false positives, and the language that contains most of the
text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import NOT_ALPHANUMERIC, lower_ascii, text_bytes, text_groups
from tessera.llm.storage import draw, written
from tessera.llm.tokenization import column

# Labelled documents that the filter learns from, about.
SAMPLE_DOCUMENTS = 20_000
# An n-gram belongs to a language if it makes up this share of its text, so a
# language has at most 50,000 of them and the filter stays sparse.
LEAST_SHARE = 2e-5
SLOT_BITS = 20
_SEEDS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_BITS = (np.arange(256)[:, None] >> np.arange(8)[None, :] & 1).astype(np.int64)


def _grams(content: np.ndarray) -> np.ndarray:
    """Runs of four bytes as numbers; whatever is no letter or digit in ASCII is a space."""
    table = np.arange(256, dtype=np.uint8)
    table[NOT_ALPHANUMERIC] = 32
    table[48:58] = 32
    letters = table[lower_ascii(content)].astype(np.uint32)
    return letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24


def _text_grams(content: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams inside each text that have a letter, and whose text each is."""
    if len(content) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    grams = _grams(content)
    owner = np.repeat(np.arange(len(places) - 1), np.diff(places))[:len(grams)]
    kept = grams != 0x20202020
    cuts = places[1:-1, None] - np.arange(1, 4)[None, :]
    kept[cuts[(cuts >= 0) & (cuts < len(kept))]] = False
    return grams[kept], owner[kept]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams ^ grams >> np.uint32(15)
    return [(mixed * seed) >> np.uint32(32 - SLOT_BITS) for seed in _SEEDS]


@dataclass
class LanguageFilter:
    languages: list[str]
    planes: np.ndarray  # for every eight languages, a byte for each slot

    def contained(self, grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """For each text and language, the n-grams that the filter finds."""
        slots, found = _slots(grams), []
        for plane in self.planes:
            masks = plane[slots[0]] & plane[slots[1]] & plane[slots[2]]
            found.append(np.bincount(owner * 256 + masks, minlength=texts * 256).reshape(texts, 256) @ _BITS)
        return np.concatenate(found, axis=1)[:, :len(self.languages)]

    def false_rates(self) -> np.ndarray:
        filled = [(self.planes[i // 8] >> (i % 8) & 1).mean() for i in range(len(self.languages))]
        return np.array(filled) ** len(_SEEDS)


def _padded(documents: DataFrame, *more: str) -> DataFrame:
    # With spaces around it, even a text of one letter has n-grams.
    return documents.select(*more, F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit("  ")).alias("text"))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content, places = text_bytes(column(batch, "text"))
        for low, high in text_groups(places):
            grams, owner = _text_grams(content[places[low]:places[high]], places[low:high + 1] - places[low])
            coded = column(batch, "lang").slice(low, high - low).dictionary_encode()
            languages = coded.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            keys, counts = np.unique(languages[owner] << np.uint64(32) | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                 pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def _quota(counts: list[int], most: int) -> float:
    """How many documents each language may give, so that all together give
    ``most``.  What rare languages leave over goes to the others."""
    for place, count in enumerate(sorted(counts)):
        share = most / (len(counts) - place)
        if count > share:
            return share
        most -= count
    return max(counts, default=0)


def _rates(sizes: dict[str, int], most: int) -> list[tuple[str, float]]:
    """The part of each language's documents to draw, so that all together give ``most``."""
    quota = _quota(list(sizes.values()), most)
    return [(language, min(1.0, quota / count)) for language, count in sizes.items()]


def _sampled(documents: DataFrame, sample_documents: int) -> DataFrame:
    """About ``sample_documents`` of the documents with ``text`` and ``lang``, drawn
    by language, so rare languages keep all their documents."""
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    rates = documents.sparkSession.createDataFrame(_rates(sizes, sample_documents), "lang string, rate double")
    return known.join(F.broadcast(rates), "lang").where(draw("doc_id", F.lit("language")) < F.col("rate"))


def fit_languages(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                  least_share: float = LEAST_SHARE) -> LanguageFilter:
    """Learn the filter from a bounded sample of the documents that have a ``text``
    and a ``lang``.  A language keeps the n-grams that make up ``least_share`` of its
    sampled text; 0 keeps all."""
    counts = (_padded(_sampled(documents, sample_documents), "lang").mapInArrow(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = written(counts, "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    typical = (counts.join(F.broadcast(totals), "lang")
               .where(F.col("n") >= F.col("total") * least_share).select("lang", "gram").toPandas())
    languages = sorted(typical["lang"].unique())
    planes = np.zeros((-(-max(1, len(languages)) // 8), 1 << SLOT_BITS), np.uint8)
    for i, language in enumerate(languages):
        for slots in _slots(typical["gram"][typical["lang"] == language].to_numpy().astype(np.uint32)):
            planes[i // 8][slots] |= np.uint8(1 << i % 8)
    return LanguageFilter(languages, planes)


def identify_languages(documents: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    score is the winner's share of all languages' matches.  A text that is null
    or has no letter is ``und`` with score 0, as is every text if the filter knows
    no language.  A text in which no language is found gets the first language
    with score 0.  Repeated rows and rows without a doc_id are judged like others.
    """
    false_rates = languages.false_rates()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages.languages, "und"], dtype=object)
        for batch in batches:
            content, places = text_bytes(column(batch, "text"))
            lettered = column(batch, "lettered").to_numpy(zero_copy_only=False).astype(bool) & (len(names) > 1)
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for low, high in text_groups(places, 1 << 21) if len(names) > 1 else ():
                grams, owner = _text_grams(content[places[low]:places[high]], places[low:high + 1] - places[low])
                found = languages.contained(grams, owner, high - low)
                total = np.bincount(owner, minlength=high - low)[:, None]
                real = np.maximum(0, found - total * false_rates) / (1 - false_rates)
                best[low:high] = real.argmax(axis=1)
                score[low:high] = real.max(axis=1) / np.maximum(real.sum(axis=1), 1e-9)
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()),
                 pa.array(np.where(lettered, score, 0.0))], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return (_padded(documents.select(F.col("doc_id").cast("long"), "text", lettered), "doc_id", "lettered")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
