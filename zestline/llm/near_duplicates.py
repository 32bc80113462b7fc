"""Near-duplicate documents by MinHash and an LSH forest, confirmed on full shingle sets.

Every document gets one MinHash signature. The forest is that signature read in
several orders: each order starts with two values of its own, and in each the
documents are sorted by the whole order. Neighbours in a sorted order share the
longest prefix there is for them, so a dense region is told apart at whatever
depth separates it, and a sparse one already at the first values.

Neighbours are confirmed first and joined to components. What that cannot reach
is completed exactly: documents that share the first two values of any order
but not a component are compared too, by their full sets. Two documents as similar as the limit of
0.75 share no such prefix with probability (1 - 0.75^2)^16 < 2e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zestline.llm.texts import distinct_pieces, keyed_texts, spread, text_slices
from zestline.operators.components import linked_components
from zestline.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
LIMIT = 0.75
HASHES, ORDERS, FIRST_ORDERS = 32, 16, 4
MEETINGS_AT_ONCE = 1_000_000  # shingles that two sets share, looked at in one step

_ODD = np.random.default_rng(2024).integers(1 << 62, 1 << 63, size=(2, 64), dtype=np.uint64) | np.uint64(1)
WORD_WEIGHTS, HASH_FACTORS, HASH_TERMS = _ODD[0, :SHINGLE_WORDS], _ODD[0, 32:], _ODD[1, :HASHES]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text as sorted 64-bit hashes, and the texts' offsets.

    Words are what ASCII white space separates, with A-Z lower-cased. A text of
    fewer words than a shingle has its whole word sequence as one; without words
    its set is empty.
    """
    pieces, codes, offsets = distinct_pieces(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))[codes]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    real = np.fromiter(map(bool, pieces), bool, len(pieces))[codes]
    hashed, owner = hashed[real], owner[real]
    words = np.bincount(owner, minlength=len(texts))
    left = np.repeat(np.cumsum(words), words) - np.arange(len(owner))  # words from here to the text's end
    mixed = np.zeros(len(hashed), np.uint64)
    for at, weight in enumerate(WORD_WEIGHTS):
        ahead = np.zeros_like(hashed)
        ahead[:len(hashed) - at] = hashed[at:]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * weight + np.where(left > at, ahead, np.uint64(at))
    first = np.repeat(np.cumsum(words) - words, words) == np.arange(len(owner))
    starts = (left >= SHINGLE_WORDS) | first
    mixed, owner = mixed[starts], owner[starts]
    order = np.lexsort((mixed, owner))
    mixed, owner = mixed[order], owner[order]
    new = np.ones(len(mixed), bool)
    new[1:] = (mixed[1:] != mixed[:-1]) | (owner[1:] != owner[:-1])
    mixed, owner = mixed[new], owner[new]
    return mixed, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, values): ``set_key`` is equal for equal sets only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            shingles, offsets = shingle_sets(texts)
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            values = np.zeros((len(texts), HASHES), np.uint32)
            keys = np.zeros((len(texts), 2), np.uint64)
            if len(some):
                starts = offsets[some]
                for k in range(HASHES):
                    mixed = (shingles * HASH_FACTORS[k] + HASH_TERMS[k]) >> np.uint64(32)
                    values[some, k] = np.minimum.reduceat(mixed, starts)
                for k in range(2):
                    mixed = (shingles ^ (shingles >> np.uint64(31))) * HASH_TERMS[k]
                    keys[some, k] = np.add.reduceat(mixed ^ (mixed >> np.uint64(30)), starts)
            flat = pa.array(values.reshape(-1).view(np.int32))
            raw = keys.tobytes()
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
                pa.array([raw[16 * i:16 * i + 16] for i in range(len(texts))], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * HASHES), flat)],
                names=["doc_id", "text_key", "n_shingles", "set_key", "values"])

    return docs.withColumn("text_key", F.xxhash64("text")) \
        .mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_key binary, values array<int>")


def _order(k: int) -> Column:
    """The signature read from the k-th order's own two values on."""
    return F.concat(F.slice("values", 2 * k + 1, HASHES), F.slice("values", 1, 2 * k))


def sorted_neighbours(sets: DataFrame) -> DataFrame:
    """(a, b): documents next to each other in a sorted order that share its first two values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_prefix, last_id = None, 0
        for batch in batches:
            pairs = []
            for prefix, doc_id in zip(batch.column("prefix").to_pylist(), batch.column("doc_id").to_pylist()):
                if prefix == last_prefix:
                    pairs.append((min(doc_id, last_id), max(doc_id, last_id)))
                last_prefix, last_id = prefix, doc_id
            yield pa.record_batch([pa.array([p[0] for p in pairs], pa.int64()),
                                   pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"])

    orders = sets.select("doc_id", F.posexplode(F.array(*[_order(k) for k in range(FIRST_ORDERS)])).alias("k", "order"))
    ranged = orders.repartitionByRange("k", "order", "doc_id").sortWithinPartitions("k", "order", "doc_id")
    prefix = F.xxhash64("k", F.col("order")[0], F.col("order")[1]).alias("prefix")
    return ranged.select("doc_id", prefix).mapInArrow(run, "a long, b long").distinct()


def regions(sets: DataFrame, orders: range = range(ORDERS)) -> DataFrame:
    """Each document with the region (the first two values) it falls in, for each of the orders."""
    firsts = [F.xxhash64(F.lit(k), F.col("values")[2 * k], F.col("values")[2 * k + 1]) for k in orders]
    return sets.withColumn("region", F.explode(F.array(*firsts)))


def confirmed(pairs: DataFrame, texts: DataFrame, limit: float = LIMIT) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``limit`` alike (intersection over union)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in text_slices(batches, "text_a"):
            sides = [shingle_sets(left), shingle_sets(pc.fill_null(batch.column("text_b"), ""))]
            alike = []
            for row in range(batch.num_rows):
                a, b = (hashes[offsets[row]:offsets[row + 1]] for hashes, offsets in sides)
                both = len(np.intersect1d(a, b, assume_unique=True))
                alike.append(both > 0 and both >= limit * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _joined(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Sets with their components joined where a link connects two; stored for the steps that follow."""
    of = sets.select("doc_id", "component")
    between = links.join(of.toDF("a", "left"), "a").join(of.toDF("b", "right"), "b").select("left", "right")
    merged = linked_components(between, "left", "right").toDF("component", "merged")
    return sets.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component")) \
        .drop("merged").checkpoint()


class SetIndex:
    """Shingle sets of one block, indexed by shingle."""

    def __init__(self, parts: list[tuple[np.ndarray, ...]]):
        self.ids, self.components, hashes, self.sizes = (np.concatenate([part[at] for part in parts]) for at in range(4))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], np.repeat(np.arange(len(self.ids)), self.sizes)[order]

    def links(self, ids: np.ndarray, components: np.ndarray, hashes: np.ndarray, sizes: np.ndarray,
              limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Links of an indexed and a given set that are at least ``limit`` alike, one for any two components."""
        first = np.searchsorted(self.hashes, hashes, side="left")
        shared = np.searchsorted(self.hashes, hashes, side="right") - first
        ends = np.cumsum(sizes)
        meetings = np.concatenate([[0], np.cumsum(shared)])[ends] // MEETINGS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(meetings)) + 1).tolist(), len(ids)]
        held, given = [], []
        for start, end in zip(cuts, cuts[1:]):
            own = slice(int(ends[start] - sizes[start]), int(ends[end - 1]))
            row = np.repeat(np.repeat(np.arange(start, end), sizes[start:end]), shared[own])
            pair, both = np.unique(row * len(self.ids) + self.owner[spread(first[own], shared[own])], return_counts=True)
            row, at = pair // len(self.ids), pair % len(self.ids)
            alike = (both >= limit * (sizes[row] + self.sizes[at] - both)) & (components[row] != self.components[at])
            given.append(row[alike])
            held.append(at[alike])
        held, given = np.concatenate(held), np.concatenate(given)
        _, one = np.unique(np.stack([self.components[held], components[given]]), axis=1, return_index=True)
        return self.ids[held[one]], ids[given[one]]


def links_between(sets: DataFrame, texts: DataFrame, orders: range, limit: float = LIMIT, block: int = 400) -> DataFrame:
    """Links (a, b) between documents that share a region of some orders but not a component, by their full sets.

    A region that is one component costs nothing. In any other, the documents
    outside its largest component are compared with all that are not in their
    own: both sides are dealt into blocks of about ``block`` documents and every
    two blocks meet in one group, so no task holds a whole region. One link is
    returned for any two components that meet there, which is all it takes to
    join them.
    """
    members = regions(sets.select("doc_id", "component", "values"), orders).drop("values")
    sizes = members.groupBy("region", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("region").agg(F.count("*").alias("components"), F.sum("size").alias("size"),
                                        F.max(F.struct("size", "component")).alias("main")).where("components > 1") \
        .select("region", F.col("main.component").alias("main"), F.ceil(F.col("size") / block).alias("blocks"),
                F.ceil((F.col("size") - F.col("main.size")) / block).alias("other_blocks"))
    members = members.join(mixed, "region")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    place = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count))
    held = members.select("region", place("blocks").alias("held"), every("other_blocks").alias("other"),
                          F.lit(False).alias("given"), "doc_id", "component")
    given = members.where("component <> main").select("region", every("blocks").alias("held"), place("other_blocks").alias("other"),
                                                      F.lit(True).alias("given"), "doc_id", "component")
    group = ["region", "held", "other"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come group by group, what is held before what is given."""
        now, parts, index = None, [], None
        for batch, rows in text_slices(batches):
            hashes, offsets = shingle_sets(rows)
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in (*group, "given")])
            ids, components = (batch.column(name).to_numpy() for name in ("doc_id", "component"))
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), len(ids)]
            found = [(np.zeros(0, np.int64),) * 2]
            for start, end in zip(cuts, cuts[1:]):
                if (key := tuple(keys[:3, start].tolist())) != now:
                    now, parts, index = key, [], None
                part = (ids[start:end], components[start:end], hashes[offsets[start]:offsets[end]],
                        np.diff(offsets[start:end + 1]))
                if not keys[3, start]:
                    parts.append(part)
                elif parts:
                    index = index or SetIndex(parts)
                    found.append(index.links(*part, limit))
            yield pa.record_batch([pa.array(np.concatenate([pair[at] for pair in found])) for at in range(2)], names=["a", "b"])

    return held.unionAll(given).join(texts, "doc_id").select(*group, "given", "doc_id", "component", "text") \
        .repartition(*group).sortWithinPartitions(*group, "given").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that near-duplicate links connect.

    Two documents are linked when their sets of distinct five-word shingles are
    at least 0.75 alike. Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest id reachable over links, itself included), kept
    (whether that is the document itself) and text_key (``xxhash64`` of the
    text, which tells rows that repeat an id apart). Equal sets are one node of
    the link graph, however many documents share them. A document without text
    or words has no shingles and is linked with nothing; an empty table gives no
    rows. Rows that repeat an id count as texts of one document, and a row without
    an id is in no group of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = keyed_texts(docs, id_column, text_column)
    signed = signatures(docs).checkpoint()
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("values").alias("values"))
    sets = sets.checkpoint()
    members = regions(sets).select("region", "doc_id")
    crowded = members.join(members.groupBy("region").count().where("count > 1"), "region").select("doc_id").distinct()
    texts = docs.join(crowded, "doc_id", "left_semi").checkpoint()
    sets = sets.join(texts.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()

    sets = _joined(sets.withColumn("component", F.col("doc_id")), confirmed(sorted_neighbours(sets), texts))
    # What the first orders join, the others need not compare again.
    for orders in (range(2), range(2, ORDERS)):
        sets = _joined(sets, links_between(sets, texts, orders))

    classes = signed.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    labels = classes.join(sets.select(F.col("doc_id").alias("first_id"), "component"), "first_id", "left") \
        .select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    found = signed.select("doc_id", "text_key", "n_shingles", "set_key").join(labels, "set_key")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"),
                        "text_key")
