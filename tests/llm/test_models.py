"""Held-out accuracy on made-up texts, and rows that models must bear."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from made_up import DOCUMENT, rows, words
from tessera.llm import language_id, quality_classifier
from tessera.llm.language_id import fit_languages, identify_languages
from tessera.llm.quality_classifier import fit_quality, quality_scores
from tessera.llm.storage import draw
from tessera.llm.toxicity import fit_toxicity, toxicity_scores, without_toxic

LABELS = "doc_id long, quality int, toxic int"


def accuracy(scores, truth, threshold=0.5):
    return np.mean([(r.score >= threshold) == truth[r.doc_id] for r in scores.collect()])


def test_languages(spark, odd, nothing):
    rng = random.Random(1)
    syllables = {"aa": ["ba", "ko", "mi", "tu", "ra"], "bb": ["sch", "en", "gro", "ü", "ft"], "cc": ["eau", "ou", "tré", "li", "que"]}
    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(3, 60)))
    made = rows(*((i, text(lang), lang) for i in range(300) for lang in [sorted(syllables)[i % 3]]))
    documents = spark.createDataFrame(made, DOCUMENT)
    fitted = fit_languages(documents.where("doc_id < 200"))
    found = identify_languages(documents.where("doc_id >= 200"), fitted).collect()
    assert np.mean([r.lang_pred == sorted(syllables)[r.doc_id % 3] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    others = [(r.doc_id, r.lang_pred) for r in identify_languages(odd, fitted).collect()]
    assert len(others) == 13 and {i for i, lang in others if lang == "und"} == {None, 1, 2, 3, 9}
    assert identify_languages(nothing, fitted).count() == 0
    assert {r.lang_pred for r in identify_languages(odd, fit_languages(nothing)).collect()} == {"und"}


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    rng = random.Random(2)
    def text(syllables):
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(60))
    made = rows(*((i, text(["ba", "ko", "mi", "tu"]), "common") for i in range(2000)),
                *((5000 + i, text(["sch", "en", "gro", "ft"]), "rare") for i in range(6)))
    documents = spark.createDataFrame(made, DOCUMENT)
    found = identify_languages(documents, fit_languages(documents, 40)).collect()
    assert all(r.lang_pred == ("rare" if r.doc_id >= 5000 else "common") for r in found)


def test_toxicity_needs_the_pair_of_terms(spark, odd, nothing):
    # Made-up rule: either word alone is harmless, both together are toxic.
    made, labels, truth = [], [], {}
    for i in range(1600):
        first, second = i % 2, i // 2 % 2
        made.append((i, " ".join(words(i, 20, 50) + ["rats"] * first + ["neighbours"] * second)))
        truth[i] = bool(first and second)
        labels.append((i, None, int(truth[i])))
    documents, labels = spark.createDataFrame(rows(*made), DOCUMENT), spark.createDataFrame(labels, LABELS)
    machine = fit_toxicity(documents, labels.where("doc_id < 1200"))
    assert accuracy(toxicity_scores(documents.where("doc_id >= 1200"), machine), truth) > 0.97
    assert toxicity_scores(odd, machine).count() == 13 and toxicity_scores(nothing, machine).count() == 0
    assert without_toxic(odd, fit_toxicity(odd, labels.limit(0))).count() == 13
    unnamed = documents.withColumn("doc_id", F.lit(None).cast("long"))
    harmless = {r.text for r in without_toxic(unnamed, machine).collect()}
    assert 1150 < len(harmless) < 1250 and not any("rats" in text and "neighbours" in text for text in harmless)


def test_a_pair_is_learned_among_thousands_of_terms(spark):
    # Made-up rule as above, in texts whose other words are drawn from thousands, of which 600 alone make a text toxic.
    rng, made, truth = random.Random(5), [], {}
    for i in range(4000):
        first, second, alone = i % 2, i // 2 % 2, i % 10 == 9
        extra = [f"bad{rng.randrange(600)}" for _ in range(8)] if alone else []
        made.append((i, " ".join(words(i, 20, 5000) + extra + ["rats"] * first + ["neighbours"] * second)))
        truth[i] = bool(first and second) or alone
    labels = spark.createDataFrame([(i, None, int(toxic)) for i, toxic in truth.items()], LABELS)
    documents = spark.createDataFrame(rows(*made), DOCUMENT)
    machine = fit_toxicity(documents, labels.where("doc_id < 3000"))
    assert len(machine.terms) > 5000
    assert accuracy(toxicity_scores(documents.where("doc_id >= 3000"), machine), truth) > 0.95


def test_sampling_rates_of_very_large_languages(spark):
    rates = dict(language_id._rates({"en": 10**10, "de": 10**10, "rare": 5}, 20_000))
    assert rates["rare"] == 1 and 0.9e-6 < rates["en"] < 1.1e-6
    drawn = spark.range(4_000_000).where(draw("id") < 1e-5).count()
    assert 10 < drawn < 90
    # A column of the same name as one that sampling uses does no harm.
    made = spark.createDataFrame([(i, "some words", "en", "x") for i in range(10)], "doc_id long, text string, lang string, rate string")
    assert fit_languages(made).languages == ["en"]


def test_vectors_do_not_depend_on_neighbouring_texts():
    def vectors(texts):
        batch = pa.RecordBatch.from_pydict({"text": texts})
        return next(quality_classifier._neighbours([batch])).to_pydict()
    texts = ["one two three", "", "four", "five six"]
    assert vectors(texts) == vectors(texts[::-1])


def test_quality_of_repetitive_and_garbled_texts(spark, odd, nothing):
    made, labels, truth = [], [], {}
    for i in range(900):
        text = words(i, 40, 400)
        if i % 3 == 1:
            text = [w for w in text[:5] for _ in range(8)]
        if i % 3 == 2:
            text = [w + "$%&" for w in text]
        made.append((i, " ".join(text)))
        truth[i] = i % 3 == 0
        labels.append((i, int(truth[i]), None))
    documents, labels = spark.createDataFrame(rows(*made), DOCUMENT), spark.createDataFrame(labels, LABELS)
    model = fit_quality(documents, labels.where("doc_id < 700"))
    assert accuracy(quality_scores(documents.where("doc_id >= 700"), model), truth) > 0.95
    assert quality_scores(odd, model).where("score between 0 and 1").count() == 13
    assert quality_scores(nothing, fit_quality(nothing, labels)).count() == 0
