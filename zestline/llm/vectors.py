"""Embedding columns as the vector operators read them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, id_column: str, vector_column: str, *more: Column, largest: float = float("inf")) -> DataFrame:
    """(vec_id, vector, and ``more`` named columns) of the rows whose vector can be worked with.

    Vectors are arrays of doubles. Left out are vectors that are NULL or empty,
    hold a NULL, NaN or infinite entry or one above ``largest``, or have another
    length than most vectors have (of equally common lengths the smaller counts).
    """
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"),
                        F.col(vector_column).cast("array<double>").alias("vector"), *more)
    # NaN is greater than any number for Spark, so this comparison finds it too.
    sound = F.forall("vector", lambda entry: F.coalesce(F.abs(entry) <= min(largest, 1.7976931348623157e308), F.lit(False)))
    rows = rows.where(sound & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual.length if usual else 0))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def matrices(batches: Iterator[pa.RecordBatch], entries: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with at most so many vector entries (one row at least), and their vectors as a matrix."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, entries // max(1, len(batch.column("vector")[0])))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield part, matrix(part.column("vector"))
