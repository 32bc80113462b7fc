"""Importance resampling of documents towards a target collection.

Runs of words are hashed into buckets. How much more often a bucket occurs in the
target than in the corpus is its gain, and a document's weight is the mean gain of
its features. Documents are drawn without replacement by their weight plus
Gumbel noise that depends on the document's id alone, so a draw can be repeated.

A batch of texts is read as one: its texts are joined with a byte that is no part
of a word, one regular expression finds all words, and the places where texts
begin tell whose each word is and which runs would cross from one text to the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zestline.llm.texts import keyed_texts, text_slices
from zestline.session import ensure_checkpoint_dir

# Digits, small letters and every character beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BETWEEN_TEXTS = b"\n"
TEXTS_AT_ONCE = 1 << 20  # bytes


def text_features(texts: pa.Array, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket) of every run of 1 to ``longest_run`` words, and each text's number of words."""
    texts = pc.ascii_lower(texts)
    starts = np.cumsum([0, *(pc.binary_length(texts).to_numpy(zero_copy_only=False) + len(BETWEEN_TEXTS))])
    found = list(WORD.finditer(BETWEEN_TEXTS.join(texts.cast(pa.binary()).to_pylist())))
    words = list(map(re.Match.group, found))
    owner = np.searchsorted(starts, np.fromiter(map(re.Match.start, found), np.int64, len(found)), side="right") - 1
    owners, hashes = [owner], [np.fromiter(map(zlib.crc32, words), np.int64, len(words))]
    for size in range(2, longest_run + 1):
        inside = owner[size - 1:] == owner[:len(owner) - size + 1]
        runs = map(b" ".join, zip(*(words[at:] for at in range(size))))
        hashes.append(np.fromiter((zlib.crc32(run) for run, own in zip(runs, inside.tolist()) if own), np.int64, int(inside.sum())))
        owners.append(owner[:len(inside)][inside])
    return np.concatenate(owners), np.concatenate(hashes) % buckets, np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, part in text_slices(batches, limit=TEXTS_AT_ONCE):
            total += np.bincount(text_features(part, longest_run, buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["bucket", "times"])

    counted = texts.select("text").mapInArrow(run, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row a bucket
        total[row.bucket] = row.times
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down; one is added to every count."""
    buckets = len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (int(corpus.sum()) + buckets) / ((s + 1) * (int(target.sum()) + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: str) -> Column:
    """1000 times a Gumbel draw that follows from the seed and the id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def drawn_rank(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the best ``percent`` of the rows that are ``eligible``; NULL for all others.

    Scores are whole numbers of a narrow range, so the number of rows above each
    score comes from a short table of scores; rows are sorted by id only within their score.
    """
    scores = scored.where("eligible").groupBy("score").agg(F.count("*").alias("own"))
    above = Window.orderBy(F.desc("score"))
    placed = scores.select("score", F.lit(True).alias("eligible"), (F.sum("own").over(above) - F.col("own")).alias("before"),
                           F.floor(F.sum("own").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    at = F.col("before") + F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    return scored.join(placed, ["eligible", "score"], "left").withColumn("rank", at) \
        .withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).cast("long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1,
             buckets: int = 10_000, seed: str = "2024", id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, preferring those that resemble the target's texts.

    Words are runs of letters and digits, A-Z in lower case; features are all runs
    of 1 to ``longest_run`` of them. Returns every document: doc_id, n_features,
    weight (the mean gain of its features, rounded down; 0 without features), score
    (weight plus noise) and rank (1, 2, ... by falling score, then by id; NULL for
    documents that are not drawn).

    A NULL text has no words. A row without an id has no score and is never drawn;
    rows that repeat an id share their noise and are ranked each. With an empty
    target all buckets are judged by the corpus alone; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = keyed_texts(docs, id_column, text_column)
    wanted = target.select(F.col(target_column).cast("string").alias("text"))
    gains = bucket_gains(*(bucket_counts(part, longest_run, buckets) for part in (texts, wanted)))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_slices(batches, limit=TEXTS_AT_ONCE):
            owner, bucket, words = text_features(part, longest_run, buckets)
            features = np.bincount(owner, minlength=len(part))
            gained = np.bincount(owner, shared.value[bucket], len(part)).astype(np.int64)  # whole numbers far below 2^53
            yield pa.record_batch([batch.column("doc_id"), pa.array(features), pa.array(gained // np.maximum(features, 1)),
                                   pa.array(words >= least_words)], names=["doc_id", "n_features", "weight", "long_enough"])

    weighed = texts.mapInArrow(run, "doc_id long, n_features long, weight long, long_enough boolean")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)) \
        .withColumn("eligible", F.col("long_enough") & F.col("score").isNotNull()).checkpoint()
    return drawn_rank(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")
