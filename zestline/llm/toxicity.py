"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

The features of a text are its distinct words, neighbouring word pairs and pairs
with one word between them. Each coordinate has its own learning rate, and the
L1 term holds a weight at zero until its feature has enough evidence, so what is
sent to the executors is a short list of weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zestline.llm.texts import (Memo, distinct_pieces, fit_in_one_task, keep_texts, keyed_texts, letters_of,
                                text_slices, words_on_lines)

TABLE_BITS = 20
KNOWN_WORDS = 300_000  # whose hashes a task keeps
THRESHOLD = 0.7
PAIR, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class ToxicityModel:
    """The weights that differ from zero, by hashed feature, and the constant term."""

    slots: np.ndarray
    weights: np.ndarray
    constant: float


class TextFeatures:
    """Hashes the features of texts; hashes of pieces already seen are kept."""

    def __init__(self):
        self.known = Memo(KNOWN_WORDS)

    def hashes(self, pieces: list[str]) -> np.ndarray:
        self.known.room_for(len(pieces), sum(map(len, pieces)))
        for piece in pieces:
            if piece not in self.known:
                word = letters_of(piece)
                self.known[piece] = xxhash.xxh3_64_intdigest(word) | 1 if word else 0
        return np.fromiter((self.known[piece] for piece in pieces), np.uint64, len(pieces))

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text number, feature slot) of every feature, with repeats."""
        pieces, codes, offsets = distinct_pieces(words_on_lines(texts))
        words = self.hashes(pieces)[codes]
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[words > 0]
        words = words[words > 0]
        found = [(owner, words)]
        for gap, salt in ((1, PAIR), (2, SKIP)):
            same = owner[gap:] == owner[:-gap]
            found.append((owner[gap:][same], ((words[:-gap] * salt) ^ words[gap:])[same]))
        hashed = np.concatenate([x[1] for x in found]) * PAIR
        return np.concatenate([x[0] for x in found]), (hashed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def fit_toxicity_model(texts: list[str] | pa.Array, labels: list[int], updates: int = 30_000, alpha: float = 3.0,
                       beta: float = 1.0, l1: float = 6.0, l2: float = 0.1, support: int = 5) -> ToxicityModel:
    """Fit by follow-the-regularised-leader, one text after the other.

    The texts are passed over, each time in another order, until ``updates``
    steps are made (at least two passes), so few texts are learned as well as many.
    ``alpha`` and ``beta`` set the per-coordinate rates, ``l1`` how much
    evidence a weight needs, ``l2`` how far weights are pulled to zero. Features
    of fewer than ``support`` texts are left out from the start.
    """
    size = 1 << TABLE_BITS
    texts = pa.array(texts, pa.string())
    pull, squares = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the constant term
    parts, counts, reader, texts_with = [], [], TextFeatures(), np.zeros(size, np.int32)
    for start in range(0, len(texts), 100):  # few texts at once: their features with repeats take far more room
        some = texts.slice(start, 100)
        owner, slots = reader.features(some)
        keys = np.unique(owner * size + slots)
        parts.append((keys % size).astype(np.int32))
        counts.append(np.bincount(keys // size, minlength=len(some)))
        texts_with += np.bincount(parts[-1], minlength=size).astype(np.int32)
    common = [texts_with[part] >= support for part in parts]
    slots = np.concatenate([np.zeros(0, np.int32), *[part[kept] for part, kept in zip(parts, common)]])
    left = [np.bincount(np.repeat(np.arange(len(own)), own)[kept], minlength=len(own)) for own, kept in zip(counts, common)]
    bounds = np.cumsum(np.concatenate([np.zeros(1, np.int64), *left]))

    def weight(at: np.ndarray) -> np.ndarray:
        free = np.where(at == size, 0.0, l1)
        over = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - free, 0)
        return -over / ((beta + np.sqrt(squares[at])) / alpha + l2)

    order = np.random.default_rng(11)
    for _ in range(max(2, -(-updates // len(texts))) if texts else 0):
        for text in order.permutation(len(texts)):
            at = np.append(slots[bounds[text]:bounds[text + 1]], size)
            now = weight(at)
            error = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - labels[text]
            grown = squares[at] + error ** 2
            pull[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * now
            squares[at] = grown
    weights = weight(np.arange(size + 1))
    slots = np.flatnonzero(weights[:-1])
    return ToxicityModel(slots, weights[slots], float(weights[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 10_000, id_column: str = "doc_id",
                         text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit the model on whole texts of at most ``sample`` labelled documents.

    The labelled ids are drawn by hash, the same for any partitioning, and the
    model is fitted in one task. Rows without a label are left out.
    """
    drawn = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label")) \
        .where("doc_id is not null and label is not null").dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id", F.lit("toxicity sample")), "doc_id").limit(sample)
    # At most ``sample`` pairs of numbers.
    chosen = keyed_texts(docs, id_column, text_column).join(F.broadcast(drawn), "doc_id").where("text is not null") \
        .orderBy("doc_id", "text").limit(sample)
    return fit_in_one_task(chosen.select("text", (F.col("label") > 0).cast("int").alias("label")), fit_toxicity_model)


class Scorer:
    """Scores texts with one model."""

    def __init__(self, model: ToxicityModel):
        self.reader, self.constant = TextFeatures(), model.constant
        self.table = np.zeros(1 << TABLE_BITS)
        self.table[model.slots] = model.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        owner, slots = self.reader.features(texts)
        weighty = self.table[slots] != 0
        keys = np.unique((owner[weighty] << TABLE_BITS) + slots[weighty])
        total = np.bincount(keys >> TABLE_BITS, self.table[keys & ((1 << TABLE_BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.constant, -35, 35)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: (doc_id, score, predicted), predicted being 1 from ``threshold`` on.

    A text that is NULL or has no word gets the score of the constant term. One
    row per input row, also for repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch, texts in text_slices(batches):
            score = scorer.scores(texts)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score),
                                   pa.array((score >= threshold).astype(np.int32))],
                                  names=["doc_id", "score", "predicted"])

    return keyed_texts(docs, id_column, text_column).mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def chooser():
        scorer = Scorer(shared.value)
        return lambda texts: scorer.scores(texts) < threshold

    return keep_texts(docs, text_column, chooser)
