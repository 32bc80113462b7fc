"""Approximate nearest neighbours: clustered lists, scanned with early abandoning.

An index fitted to a bounded sample holds a random rotation and the centres of the
lists that every vector is dealt to. A query visits the lists whose centres are
nearest. There the rotated vectors are read in column blocks: after each block the
distance so far estimates the whole distance, and a hypothesis test abandons the
candidates that are too far to be among the nearest but for a tiny probability.
The distances of those that are left are computed from the original vectors.

How many lists a query visits is found on the sample by comparing with brute force
there. All rows are indexed, and neighbours in them lie closer than in a sample, so
the share of neighbours that is found is at least the one aimed at.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zestline.llm.texts import spread
from zestline.llm.vectors import finite_vectors, matrices, matrix
from zestline.session import ensure_checkpoint_dir

SAMPLE_ENTRIES = 1_300_000  # entries of all sampled vectors together: 20,000 vectors of 64 dimensions
SAMPLE_VECTORS = 20_000
AIM = 0.97  # share of the true neighbours whose lists are visited, in the sample
BLOCK_ENTRIES = 1 << 19  # entries of the vectors of one list that are searched together
COLUMNS = 16
DOUBT = 2.1  # the test errs with a probability that falls with the square of this exponentially


@dataclass
class ListIndex:
    """A rotation, the lists' centres (rotated) and how many lists a query visits."""

    rotation: np.ndarray
    centres: np.ndarray
    visits: int

    def by_distance(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of every vector to every centre, less a constant for each vector."""
        return (self.centres ** 2).sum(axis=1) - 2 * (vectors @ self.rotation) @ self.centres.T


def fit_index(vectors: np.ndarray, lists: int, k: int, steps: int = 8) -> ListIndex:
    """Cluster sampled vectors into ``lists`` and find how many of them hold ``AIM`` of the neighbours."""
    draw = np.random.default_rng(5)
    rotation, _ = np.linalg.qr(draw.standard_normal((vectors.shape[1],) * 2))
    rotated = vectors @ rotation
    index = ListIndex(rotation, rotated[draw.permutation(len(rotated))[:lists]], lists)
    for _ in range(steps):
        own = index.by_distance(vectors).argmin(axis=1)
        sizes = np.bincount(own, minlength=len(index.centres))
        sums = np.stack([np.bincount(own, column, len(sizes)) for column in rotated.T], axis=1)
        index.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], index.centres)
    own = index.by_distance(vectors).argmin(axis=1)
    asks = draw.permutation(len(vectors))[:200]
    apart = (vectors ** 2).sum(axis=1) - 2 * vectors[asks] @ vectors.T
    apart[np.arange(len(asks)), asks] = np.inf
    near = np.argsort(apart, axis=1)[:, :min(k, len(vectors) - 1)]
    turn = np.argsort(np.argsort(index.by_distance(vectors[asks]), axis=1), axis=1)  # when each list is visited
    visited = np.sort(turn[np.arange(len(asks))[:, None], own[near]].reshape(-1))
    index.visits = int(visited[int(AIM * (len(visited) - 1))]) + 1 if len(visited) else 1
    return index


def train_index(vectors: DataFrame, k: int) -> tuple[ListIndex, int]:
    """Fit an index to at most 20,000 vectors, drawn by hash, in one task; also returns the number of vectors."""
    count = vectors.count()
    length = len(vectors.first().vector)
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit("index sample")), "vec_id").limit(min(SAMPLE_VECTORS, SAMPLE_ENTRIES // length + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = np.concatenate([matrix(batch.column("vector")) for batch in batches if batch.num_rows])
        lists = max(1, min(int(count ** 0.5), len(drawn) // 20))
        yield pa.record_batch([pa.array([pickle.dumps(fit_index(drawn, lists, k))], pa.binary())], names=["model"])

    return pickle.loads(sample.select("vector").coalesce(1).mapInArrow(run, "model binary").first().model), count


class Block:
    """Vectors of one list, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.ids, self.vectors, self.rotated = ids, vectors, vectors @ rotation
        self.longest = (vectors ** 2).sum(axis=1).max()

    def distances(self, asks: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Exact distances between some queries and some vectors, a bounded number at once."""
        step = max(1, (1 << 20) // asks.shape[1])
        parts = [np.sqrt(((asks[row[i:i + step]] - self.vectors[at[i:i + step]]) ** 2).sum(axis=1)) for i in range(0, len(row), step)]
        return np.concatenate([np.zeros(0), *parts])

    def search(self, asks: np.ndarray, rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, vector id, distance) of the k nearest vectors of each query that the tests leave."""
        size, k = asks.shape[1], min(k, len(self.ids))
        first = slice(0, COLUMNS)
        so_far = (rotated[:, first] ** 2).sum(axis=1)[:, None] + (self.rotated[:, first] ** 2).sum(axis=1) \
            - 2 * rotated[:, first] @ self.rotated[:, first].T
        # The most promising candidates are measured first: the k-th of them bounds what is worth reading.
        promising = np.argpartition(so_far, k - 1, axis=1)[:, :k]
        row = np.repeat(np.arange(len(asks)), k)
        reach = self.distances(asks, row, promising.reshape(-1)).reshape(-1, k).max(axis=1)
        rounding = 1e-12 * ((rotated ** 2).sum(axis=1) + self.longest)  # of sums over rotated entries
        row, at = np.nonzero(so_far <= ((self.allowance(min(COLUMNS, size), size) * reach) ** 2 + rounding)[:, None])
        apart = so_far[row, at]
        for start in range(COLUMNS, size, COLUMNS):
            columns = slice(start, start + COLUMNS)
            apart = apart + ((rotated[row, columns] - self.rotated[at, columns]) ** 2).sum(axis=1)
            near = apart <= (self.allowance(min(start + COLUMNS, size), size) * reach[row]) ** 2 + rounding[row]
            row, at, apart = row[near], at[near], apart[near]
        exact = self.distances(asks, row, at)
        order = np.lexsort((self.ids[at], exact, row))
        row, at, exact = row[order], at[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[best], self.ids[at[best]], exact[best]

    @staticmethod
    def allowance(seen: int, size: int) -> float:
        """What part of the reach the distance over ``seen`` of ``size`` rotated columns may have."""
        return 1.0 if seen == size else (seen / size) ** 0.5 * (1 + DOUBT / seen ** 0.5)


def visits(asked: DataFrame, index: ListIndex, blocks: np.ndarray, sizes: np.ndarray, k: int) -> DataFrame:
    """(list, block, vec_id, vector): every query once for each block of the lists that it visits.

    A query goes on to further lists until those that it visits hold k vectors.
    """
    shared = asked.sparkSession.sparkContext.broadcast((index, blocks, sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, blocks, sizes = shared.value
        for part, vectors in matrices(batches, entries=1 << 14):
            order = np.argsort(index.by_distance(vectors), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            row, turn = np.nonzero((np.arange(order.shape[1]) < index.visits) | (before < k))
            places = order[row, turn]
            row, places, block = np.repeat(row, blocks[places]), np.repeat(places, blocks[places]), \
                spread(np.zeros(len(places), np.int64), blocks[places])
            yield pa.record_batch([pa.array(places), pa.array(block), *(part.column(name).take(pa.array(row)) for name in ("vec_id", "vector"))],
                                  names=["list", "block", "vec_id", "vector"])

    return asked.select("vec_id", "vector").mapInArrow(run, "list long, block long, vec_id long, vector array<double>")


def nearest(table: DataFrame, asks: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest other vectors, by Euclidean distance, of every row for which ``asks`` holds.

    Returns query_id, rank (from 1), vec_id and score (the distance); equal
    distances go to the smaller id. If there are fewer than k other vectors, all
    are returned. Vectors that are NULL, empty or all zero, hold NULL or non-finite
    entries or have an unusual length take no part, and rows without an id neither;
    rows that repeat an id are found each, but never by their own id. An empty
    table gives no rows.

    Of equal vectors only the k + 1 smallest ids can be among anyone's nearest, so
    the others are not searched, and equal queries are answered once.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    rows = finite_vectors(table, id_column, vector_column, F.coalesce(asks, F.lit(False)).alias("asks")) \
        .where("vec_id is not null").where(F.exists("vector", lambda entry: entry != 0))
    equal = Window.partitionBy("vector").orderBy("vec_id")
    held = rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).select("vec_id", "vector").checkpoint()
    schema = "query_id long, rank int, vec_id long, score double"
    if held.isEmpty():
        return spark.createDataFrame([], schema)
    index, _ = train_index(held, k)
    shared = spark.sparkContext.broadcast(index)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in matrices(batches, entries=1 << 18):
            yield pa.record_batch([pa.array(shared.value.by_distance(vectors).argmin(axis=1)), *part.columns],
                                  names=["list", *part.schema.names])

    placed = held.mapInArrow(dealt, "list long, vec_id long, vector array<double>").checkpoint()
    sizes = np.zeros(len(index.centres), np.int64)
    for row in placed.groupBy("list").count().collect():  # one row a list
        sizes[row.list] = row["count"]
    blocks = -(-sizes * index.rotation.shape[0] // BLOCK_ENTRIES)
    many = F.array(*[F.lit(int(count)) for count in np.maximum(blocks, 1)])
    placed = placed.select("list", F.pmod(F.xxhash64("vec_id"), F.get(many, F.col("list").cast("int"))).alias("block"),
                           F.lit(False).alias("asks"), "vec_id", "vector")

    asked = rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    sent = visits(asked, index, blocks, sizes, k + 1).select("list", "block", F.lit(True).alias("asks"), "vec_id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come block by block, what is held before what is asked."""
        now, parts, block = None, [], None
        for part, vectors in matrices(batches, entries=1 << 14):
            ids = part.column("vec_id").to_numpy()
            keys = np.stack([part.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("list", "block", "asks")])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), len(ids)]
            for start, end in zip(cuts, cuts[1:]):
                if (key := tuple(keys[:2, start].tolist())) != now:
                    now, parts, block = key, [], None
                if not keys[2, start]:
                    parts.append((ids[start:end], vectors[start:end]))
                elif parts:
                    block = block or Block(*(np.concatenate(own) for own in zip(*parts)), shared.value.rotation)
                    own = vectors[start:end]
                    row, found, apart = block.search(own, own @ shared.value.rotation, k + 1)
                    yield pa.record_batch([pa.array(ids[start:end][row]), pa.array(found), pa.array(apart)],
                                          names=["asked", "vec_id", "score"])

    found = placed.unionByName(sent).repartition("list", "block").sortWithinPartitions("list", "block", "asks") \
        .mapInArrow(run, "asked long, vec_id long, score double")
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    answers = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1) \
        .groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))  # k + 1 entries at most
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct() \
        .join(asked.withColumnRenamed("vec_id", "asked"), "vector").select("query_id", "asked")
    others = F.slice(F.filter("near", lambda one: one["vec_id"] != F.col("query_id")), 1, k)
    return queries.join(answers, "asked").select("query_id", F.posexplode(others).alias("at", "one")) \
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("one.vec_id").alias("vec_id"), F.col("one.score").alias("score"))
