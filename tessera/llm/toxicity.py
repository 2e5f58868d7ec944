"""Toxicity scores from a factorization machine over hashed terms.

A word may be harmless alone and toxic beside another, such as an insult beside
the mention of a group.  A linear model adds weights and misses that.  Here each
term also has a vector, and the product of two terms' vectors weighs the pair,
so pairs cost no more than terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import NOT_ALPHANUMERIC, find_words, lower_ascii, text_bytes, text_groups
from tessera.llm.storage import labelled_sample
from tessera.llm.tokenization import column
from tessera.llm.training import batches, sigmoid

# Labelled documents that the model learns from, about.
SAMPLE_DOCUMENTS = 20_000
TERM_BITS = 20
# Texts that a worker scores at once, in bytes.
GROUP_BYTES = 1 << 21
FACTORS = 8
# Batches that the machine learns from, their size and the first step's length.
STEPS = 800
BATCH = 64
RATE = 0.3
# How much more a missed toxic text costs than a harmless one that is accused.
TOXIC_COST = 5
# A term counts in full if its documents' labels lie so many standard deviations
# from chance.  Others count in proportion, but never less than the least part.
FULL_EVIDENCE = 8
LEAST_PART = 0.02
SHRINKAGE = 3e-3
TOXIC_SCORE = 0.3


def _terms(content: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed term at each word, and for each text its first word."""
    words, _, firsts = find_words(lower_ascii(content), places, NOT_ALPHANUMERIC)
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int64), firsts


def _document_terms(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in frames:
        terms, firsts = _terms(*text_bytes(column(batch, "text")))
        yield pa.RecordBatch.from_arrays(
            [column(batch, "label"), pa.array([np.unique(terms[a:b]) for a, b in zip(firsts[:-1], firsts[1:])],
                                              pa.list_(pa.int32()))], ["label", "terms"])


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted
    bias: float
    weights: np.ndarray  # for each term its own weight, then its vector

    def margins(self, weights: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of texts before the sigmoid, and the sums of their terms' weights.
        ``weights`` has a row for each term of each text, ``firsts`` each text's first."""
        sums = np.add.reduceat(weights, firsts, axis=0)
        squares = np.add.reduceat(weights[:, 1:]**2, firsts, axis=0)
        return self.bias + sums[:, 0] + (sums[:, 1:]**2 - squares).sum(axis=1) / 2, sums

    def score(self, texts: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        """Probabilities of ``count`` texts, given pairs of a text and one of its terms (by place)."""
        pairs = np.unique(texts * max(1, len(self.terms)) + terms)
        texts, firsts = np.unique(pairs // max(1, len(self.terms)), return_index=True)
        margins = np.full(count, self.bias)
        if len(pairs):
            margins[texts] = self.margins(self.weights[pairs % len(self.terms)], firsts)[0]
        return sigmoid(margins)


def _evidence(seen: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """The part of each term that counts, by how many documents and toxic ones have
    it.  Most terms are rare, and the labels of their few documents say little, so
    they start from almost nothing."""
    deviations = np.abs(toxic - seen * share) / np.sqrt(seen + 5)
    return np.clip(deviations / FULL_EVIDENCE, LEAST_PART, 1).astype(np.float32)[:, None]


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> FactorizationMachine:
    """Learn from a bounded sample of the documents that ``labels`` marks as
    ``toxic`` 0 or 1.  Every hashed term of the sample gets a weight and a vector.
    Without labels no text counts as toxic."""
    sample = labelled_sample(documents, labels, "toxic", sample_documents)
    table = sample.select("label", "text").mapInArrow(_document_terms, "label int, terms array<int>").toArrow()
    truth = table["label"].to_numpy().astype(np.float32)
    toxic = int(truth.sum())
    machine = FactorizationMachine(np.zeros(0, np.int64), float(np.log((toxic + 0.1) / (len(truth) - toxic + 1))),
                                   np.zeros((0, 1 + FACTORS), np.float32))
    counts = pc.list_value_length(table["terms"]).to_numpy().astype(np.int64)
    truth, counts = truth[counts > 0], counts[counts > 0]
    if not len(truth):
        return machine
    firsts = np.append(0, np.cumsum(counts))
    # All slots are counted at once, which takes less memory than sorting all terms.
    slots = pc.list_flatten(table["terms"]).to_numpy()
    seen = np.bincount(slots, minlength=1 << TERM_BITS)
    in_toxic = np.bincount(slots[np.repeat(truth > 0, counts)], minlength=1 << TERM_BITS)
    machine.terms = np.flatnonzero(seen)
    place = np.zeros(1 << TERM_BITS, np.int32)
    place[machine.terms] = np.arange(len(machine.terms))
    terms = place[slots]
    part = _evidence(seen[machine.terms], in_toxic[machine.terms], float(truth.mean()))
    del table, slots, seen, in_toxic, place
    machine.weights = np.zeros((len(part), 1 + FACTORS), np.float32)
    machine.weights[:, 1:] = np.random.default_rng(3).standard_normal((len(part), FACTORS), np.float32) * 0.05
    steps, bias_steps = np.full_like(machine.weights, 0.01), 0.01
    for rows in batches(len(truth), BATCH, STEPS, seed=5):
        counts = np.diff(firsts)[rows]
        begins = np.cumsum(counts) - counts
        own = terms[np.repeat(firsts[rows] - begins, counts) + np.arange(counts.sum())]
        weights = machine.weights[own] * part[own]
        margins, sums = machine.margins(weights, begins)
        error = (sigmoid(margins) - truth[rows]) * np.where(truth[rows] > 0, TOXIC_COST, 1)
        slopes = np.repeat(sums, counts, axis=0) - weights
        slopes[:, 0] = 1
        slopes *= np.repeat(error, counts)[:, None] * part[own]
        # Only the batch's own terms move, each by steps that shorten as it is seen more.
        order = np.argsort(own, kind="stable")
        moved, at = np.unique(own[order], return_index=True)
        gradient = np.add.reduceat(slopes[order], at, axis=0) + SHRINKAGE * machine.weights[moved]
        steps[moved] += gradient**2
        machine.weights[moved] -= RATE * gradient / np.sqrt(steps[moved])
        bias_steps += error.sum()**2
        machine.bias -= float(RATE * error.sum() / np.sqrt(bias_steps))
    machine.weights *= part
    return machine


def _scored(machine: FactorizationMachine, result: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]):
    """Score the texts of every batch; ``result`` makes the rows to return of a batch and its scores."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << TERM_BITS, -1, np.int32)
        place[machine.terms] = np.arange(len(machine.terms))
        for batch in frames:
            content, places = text_bytes(column(batch, "text"))
            scores = np.zeros(len(batch))
            for low, high in text_groups(places, GROUP_BYTES):
                terms, firsts = _terms(content[places[low]:places[high]], places[low:high + 1] - places[low])
                found = place[terms]
                at = np.flatnonzero(found >= 0)
                scores[low:high] = machine.score(np.searchsorted(firsts, at, "right") - 1, found[at].astype(np.int64), high - low)
            yield result(batch, scores)
    return run


def toxicity_scores(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null text counts as empty and gets the score of a text without known terms.
    Repeated rows and rows without a doc_id are scored like any other."""
    def result(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scored(machine, result), "doc_id long, score double")


def without_toxic(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``documents`` without those whose score reaches ``TOXIC_SCORE``.  Each row is
    judged by its own text, whatever its doc_id."""
    def result(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return batch.filter(pa.array(scores < TOXIC_SCORE))

    return documents.mapInArrow(_scored(machine, result), documents.schema)
