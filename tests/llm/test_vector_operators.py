"""Whitening and neighbour search against brute force. All vectors are made up."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from zestline.llm import neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, vector string, asks string, place long"
SIZE = 40


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, SIZE))
    found = {i: (centres[i % 6] + draw.normal(size=SIZE) * 0.7).astype(np.float32) for i in range(900)}
    found |= {1000 + i: found[0] for i in range(30)}  # a vector that many rows share
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [], [None] * SIZE, [float("nan")] * SIZE, [float("inf")] + [0.0] * (SIZE - 1), [1.0, 2.0]]
    rows = [(i, vector.tolist(), "v", None, 1) for i, vector in vectors.items()]
    rows += [(2000 + i, vector, None, "a", None) for i, vector in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_whitening_equals_a_direct_decomposition(table, vectors):
    rows = whitening.whiten(table, components=5).toPandas()
    ids = sorted(vectors)
    entries = np.floor(64 * np.stack([vectors[i] for i in ids]).astype(float)) + 1_000_000
    centred = entries - entries.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(ids))
    wanted = centred @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = rows.pivot(index="vec_id", columns="component", values="whitened")
    assert found.index.tolist() == ids and list(found.columns) == [1, 2, 3, 4, 5]
    assert np.allclose(np.abs(found.to_numpy()), np.abs(wanted), atol=1e-6)
    assert np.allclose(rows.groupby("component").explained.first(), values[::-1][:5] / values.sum())
    exact = [int(entry) for entry in entries.sum(axis=0)]
    for row in rows[rows.component == 1].itertuples():
        own = [int(entry) for entry in entries[ids.index(row.vec_id)]]
        assert row.deviation == sum((len(ids) * x - total) ** 2 for x, total in zip(own, exact))
    assert (rows.n == len(ids)).all() and rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9


def test_sums_of_squares_are_exact_for_large_entries():
    entries = np.array([[6_000_000, -6_000_001, 3], [5_999_999, 6_000_000, 4]])
    pairs = [sum((int(row[i]) + int(row[j])) ** 2 for row in entries)
             for i, j in itertools.combinations_with_replacement(range(3), 2)]
    assert whitening.squares_of_sums(entries).tolist() == pairs


def test_directions_without_variance_are_no_components(spark):
    rows = [(i, [float(i % 3), 5.0, float(i % 3)]) for i in range(12)] + [(0, [0.0, 5.0, 0.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert len(found) == 13 and set(found.component) == {1}
    same = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.where("vec_id > 5")).count() == 0


def test_neighbours_are_found_with_exact_distances(table, vectors):
    rows = neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=7).toPandas()
    ids, matrix = np.array(sorted(vectors)), np.stack([vectors[i] for i in sorted(vectors)]).astype(float)
    hits = total = 0
    for query in ids[ids % 10 == 0]:
        apart = np.sqrt(((matrix - matrix[np.searchsorted(ids, query)]) ** 2).sum(axis=1))
        others = ids != query
        best = ids[others][np.lexsort((ids[others], apart[others]))[:7]]
        own = rows[rows.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5, 6, 7]
        assert np.allclose(own.score, apart[np.searchsorted(ids, own.vec_id)], atol=1e-12)
        assert list(zip(own.score, own.vec_id)) == sorted(zip(own.score, own.vec_id))
        if query == 0 or query >= 1000:  # equal vectors: the smallest ids, exactly
            assert own.vec_id.tolist() == best.tolist()
        hits, total = hits + len(set(best) & set(own.vec_id)), total + 7
    assert set(rows.query_id) == set(ids[ids % 10 == 0]) and hits / total >= 0.9


def test_few_vectors_are_all_returned(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 0.0]), (3, [3.0, 0.0]), (3, [3.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0).collect()
    assert [(row.rank, row.vec_id) for row in sorted(found, key=lambda row: row.rank)] == [(1, 1), (2, 3), (3, 3)]
    assert neighbours.nearest(table, F.lit(None).cast("boolean")).count() == 0
    assert neighbours.nearest(table.where("vec_id = 2"), F.lit(True)).count() == 0


def test_small_blocks_give_the_same_neighbours(table, monkeypatch):
    whole = neighbours.nearest(table, F.col("vec_id") % 50 == 0, k=3).toPandas()
    monkeypatch.setattr(neighbours, "BLOCK_ENTRIES", 10 * SIZE)
    parts = neighbours.nearest(table, F.col("vec_id") % 50 == 0, k=3).toPandas()
    key = ["query_id", "rank"]
    assert (whole.sort_values(key).vec_id.to_numpy() == parts.sort_values(key).vec_id.to_numpy()).mean() > 0.97
