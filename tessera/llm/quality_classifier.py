"""Quality scores from random-indexing word vectors and a small network.

Random indexing gives every word a fixed, sparse random vector and describes a
word by the sum of its neighbours' vectors, so words used alike are close and
no co-occurrence table is needed.  A document pools the vectors of its words and
the products of neighbouring words' vectors, which show repetition.  A network
of two layers turns them into a probability.  Its temperature is fitted on
documents that the network did not learn from, so probabilities are calibrated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import NOT_ALPHANUMERIC, WHITE_SPACE, text_bytes, text_groups, tile_hashes
from tessera.llm.storage import labelled_sample, written
from tessera.llm.tokenization import column
from tessera.llm.training import batches, descend, sigmoid

# Labelled documents that vectors and network learn from, about.
SAMPLE_DOCUMENTS = 20_000
WORD_BITS = 14
DIMENSIONS = 32
HIDDEN = 32
# Each word's random vector has so many entries of 1 or -1.
NONZERO = 4
# Batches that the network learns from.
STEPS = 6000
# Tasks that read the sample's neighbours; each returns one table of vectors.
VECTOR_TASKS = 32
_AT_ONCE = 1 << 16
_KINDS = np.where(WHITE_SPACE, 0, np.where(NOT_ALPHANUMERIC, 2, 1)).astype(np.uint8)


def _random_vectors() -> np.ndarray:
    draw = np.random.default_rng(17)
    vectors = np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
    for _ in range(NONZERO):
        vectors[np.arange(len(vectors)), draw.integers(0, DIMENSIONS, len(vectors))] = draw.choice([-1, 1], len(vectors))
    return vectors


def _words(content: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words in reading order, and for each text its first word.  A run of
    letters and digits is a word, and so is a run of other signs."""
    kinds = _KINDS[content]
    first = np.ones(len(content), bool)
    first[1:] = kinds[1:] != kinds[:-1]
    first[places[:-1][places[:-1] < places[1:]]] = True
    starts = np.flatnonzero(first)
    solid = kinds[starts] > 0
    words = (tile_hashes(content, starts)[solid] >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return words, np.searchsorted(starts[solid], places)


def _neighbours(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, sums = _random_vectors(), np.zeros((1 << WORD_BITS, DIMENSIONS))
    for batch in frames:
        content, places = text_bytes(column(batch, "text"))
        for low, high in text_groups(places, 1 << 20):
            words, firsts = _words(content[places[low]:places[high]], places[low:high + 1] - places[low])
            # Words on both sides of a text's end are no neighbours.
            inside = np.ones(len(words) + 1, bool)
            inside[firsts] = False
            lefts = np.flatnonzero(inside[1:-1])
            for at in range(0, len(lefts), _AT_ONCE):
                left = words[lefts[at:at + _AT_ONCE]]
                right = words[lefts[at:at + _AT_ONCE] + 1]
                for d in range(DIMENSIONS):
                    sums[:, d] += np.bincount(left, own[right, d], len(sums)) + np.bincount(right, own[left, d], len(sums))
    yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()])], ["vectors"])


def _pooled(words: np.ndarray, firsts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Means over each text of its word vectors and of neighbours' products, and its log length."""
    counts = np.diff(firsts)
    sums = np.zeros((len(counts), 2 * DIMENSIONS))
    for low in range(0, len(words), _AT_ONCE):
        part = vectors[words[low:low + _AT_ONCE + 1]]
        high = min(len(words), low + _AT_ONCE)
        following = np.zeros((high - low, DIMENSIONS), np.float32)
        following[:len(part) - 1] = part[1:high - low + 1]
        last = firsts[1:][counts > 0] - 1
        following[last[(last >= low) & (last < high)] - low] = 0
        part = part[:high - low]
        texts = np.flatnonzero((counts > 0) & (firsts[1:] > low) & (firsts[:-1] < high))
        begin = np.maximum(firsts[texts] - low, 0)
        sums[texts, :DIMENSIONS] += np.add.reduceat(part, begin)
        sums[texts, DIMENSIONS:] += np.add.reduceat(part * following, begin)
    return np.column_stack([sums / np.maximum(counts, 1)[:, None], np.log1p(counts)]).astype(np.float32)


def _features(documents: DataFrame, vectors: np.ndarray, name: str, kind: str) -> DataFrame:
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            content, places = text_bytes(column(batch, "text"))
            rows = [_pooled(*_words(content[places[low]:places[high]], places[low:high + 1] - places[low]), vectors)
                    for low, high in text_groups(places)]
            flat = np.concatenate(rows) if rows else np.zeros((0, 2 * DIMENSIONS + 1), np.float32)
            yield pa.RecordBatch.from_arrays([column(batch, name), pa.array(list(flat), pa.list_(pa.float32()))],
                                             [name, "features"])
    return documents.select(name, "text").mapInArrow(run, f"{name} {kind}, features array<float>")


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]  # weights and bias of the hidden layer, then of the output
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh((features - self.mean) / self.spread @ self.layers[0] + self.layers[1])

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.layers[2] + self.layers[3][0]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features) / self.temperature)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from a bounded sample of the documents that ``labels`` marks with a
    ``quality`` of 0 or 1.  Without labels every text scores about a half."""
    sample = written(labelled_sample(documents, labels, "quality", sample_documents).select("label", "text"), "quality-sample")
    vectors = np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
    tables = sample.select("text").coalesce(VECTOR_TASKS).mapInArrow(_neighbours, "vectors binary")
    for row in tables.toLocalIterator():
        vectors += np.frombuffer(row["vectors"], np.float32).reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)

    table = _features(sample, vectors, "label", "int").toPandas()
    features = np.array(table["features"].tolist(), np.float32).reshape(len(table), 2 * DIMENSIONS + 1)
    truth = table["label"].to_numpy(np.float32)
    draw = np.random.default_rng(23)
    order = draw.permutation(len(truth))
    learned, held = order[len(order) // 5:], order[:len(order) // 5]
    layers = [draw.normal(0, features.shape[1]**-0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, 0.01, HIDDEN), np.zeros(1)]
    known = features[learned] if len(learned) else np.zeros((1, features.shape[1]), np.float32)
    model = QualityModel(vectors, known.mean(axis=0), known.std(axis=0) + 1e-4, [x.astype(np.float32) for x in layers])

    def gradients(chosen: np.ndarray) -> list[np.ndarray]:
        x = features[learned[chosen]]
        hidden = model.hidden(x)
        error = (sigmoid(hidden @ model.layers[2] + model.layers[3][0]) - truth[learned[chosen]]) / len(chosen)
        back = error[:, None] * model.layers[2] * (1 - hidden**2)
        scaled = (x - model.mean) / model.spread
        return [scaled.T @ back + 1e-4 * model.layers[0], back.sum(axis=0),
                hidden.T @ error + 1e-4 * model.layers[2], error.sum(keepdims=True)]

    descend(model.layers, gradients, batches(len(learned), 128, STEPS, seed=29), rate=0.003)
    if len(held):
        margins, truth = model.margins(features[held]), truth[held]
        losses = {t: -np.mean(np.log(np.where(truth > 0, sigmoid(margins / t), sigmoid(-margins / t)) + 1e-12))
                  for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every whole text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null text counts as empty and gets the score of a text without words.
    Repeated rows and rows without a doc_id are scored like any other."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            content, places = text_bytes(column(batch, "text"))
            scores = np.zeros(len(batch))
            for low, high in text_groups(places):
                words, firsts = _words(content[places[low]:places[high]], places[low:high + 1] - places[low])
                scores[low:high] = model.probabilities(_pooled(words, firsts, model.vectors))
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
