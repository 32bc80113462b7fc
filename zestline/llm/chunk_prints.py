"""Document fingerprints from content-defined chunks.

A rolling gear hash over the bytes of a text chooses the chunk ends, so an edit
moves only the ends near it and the other chunks keep their digests. The cut
rule is normalised: cuts are rare before a chunk has its usual size and frequent
after it, which keeps sizes close together. A fingerprint is the set of chunk
digests with their lengths; the share of a text's length whose chunks are also in
another text measures how much of it the other contains.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zestline.llm.texts import keyed_texts, text_slices

LEAST, USUAL, MOST = 8, 40, 255  # bytes in a chunk
RARE, FREQUENT = np.uint32(0x7F << 25), np.uint32(0x0F << 28)  # one cut in 128 and in 16 bytes
WINDOW = 32

GEAR = np.random.default_rng(64).integers(0, 1 << 32, 256, dtype=np.uint32)
GEAR[0] = 0  # texts are hashed side by side with zero bytes between them, which leave no trace

Print = dict[str, int]


def fingerprints(texts: list[bytes]) -> list[Print]:
    """The chunks of each text: digest and length as ten hex digits, with the length."""
    data = (b"\0" * WINDOW).join([*texts, b""])
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    width = 1
    while width < WINDOW:  # twice the window with each step
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
        width *= 2
    often = np.flatnonzero((rolled & FREQUENT) == 0)
    rarely = often[(rolled[often] & RARE) == 0].tolist()
    often = often.tolist()
    often.append(len(data) + MOST)
    rarely.append(len(data) + MOST)
    prints, start, digest = [], 0, xxhash.xxh32_hexdigest
    for text in texts:
        end, chunks = start + len(text), {}
        while start < end:
            cut = rarely[bisect_left(rarely, start + LEAST - 1)] + 1
            if cut > start + USUAL:
                cut = min(often[bisect_left(often, start + USUAL)] + 1, start + MOST)
            cut = min(cut, end)
            chunks[f"{digest(data[start:cut])}{cut - start:02x}"] = cut - start
            start = cut
        prints.append(chunks)
        start = end + WINDOW
    return prints


def contained(own: Print, other: Print) -> float:
    """The share of ``own``, by length, that ``other`` has too; two empty texts contain each other."""
    if not own:
        return float(not other)
    return sum(map(own.__getitem__, own.keys() & other.keys())) / sum(own.values())


def with_next(docs: DataFrame) -> DataFrame:
    """Add each document's follower in descending id order as ``next_text``; the first follows the last.

    Documents are dealt into blocks of neighbouring ids, each with a copy of the
    document that follows its last one, so no task needs the order of all. Only
    the blocks' bounds and first ids, a few for each partition, reach the driver.
    """
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(docs.approxQuantile("doc_id", [k / blocks for k in range(1, blocks)], 0.2 / blocks) or [0.0])

    def block_of(ids: pa.Array) -> np.ndarray:
        return np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False).astype(np.float64), side="right")

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"block": block_of(batch.column("doc_id")), "doc_id": batch.column("doc_id")})
            yield from table.group_by("block").aggregate([("doc_id", "max")]).select(
                ["block", "doc_id_max"]).rename_columns(["block", "top"]).to_batches()

    first = docs.select("doc_id").mapInArrow(tops, "block long, top long").groupBy("block").agg(F.max("top").alias("top"))
    filled = sorted((row.block, row.top) for row in first.collect())
    follows = {top: filled[(at + 1) % len(filled)][0] for at, (_, top) in enumerate(filled)}
    leaders = pa.array(sorted(follows), pa.int64())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            yield pa.record_batch([pa.array(block_of(ids)), pa.array([False] * len(ids)), *batch.columns],
                                  names=["block", "copy", "doc_id", "text"])
            copies = batch.filter(pa.compute.is_in(ids, leaders))
            if copies.num_rows:
                yield pa.record_batch([pa.array([follows[i] for i in copies.column("doc_id").to_pylist()], pa.int64()),
                                       pa.array([True] * copies.num_rows), *copies.columns],
                                      names=["block", "copy", "doc_id", "text"])

    down = Window.partitionBy("block").orderBy("copy", F.desc("doc_id"), "text")
    return docs.mapInArrow(deal, "block long, copy boolean, doc_id long, text string") \
        .withColumn("next_text", F.lead("text").over(down)).where("not copy").select("doc_id", "text", "next_text")


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each document and an edited form whose last third comes from the next document.

    With n code points, the last floor(n / 3) are replaced by the first as many
    of the next document in descending id order. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint and how much of the document
    the edited text and the next document contain (near_edited, near_next, 0 to 1).
    A NULL text counts as empty and has an empty fingerprint; rows that repeat an
    id follow each other by text; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            own = texts.to_pylist()
            after = [text or "" for text in batch.column("next_text").to_pylist()]
            edited = [(text[:len(text) - len(text) // 3] + other[:len(text) // 3]).encode()
                      for text, other in zip(own, after)]
            distinct = {text: None for text in [*own, *after]}
            distinct = dict(zip(distinct, fingerprints([text.encode() for text in distinct])))
            of_edited = fingerprints(edited)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array([len(text) for text in own], pa.int64()),
                pa.array([hashlib.sha256(text).hexdigest() for text in edited]),
                pa.array(["".join(sorted(distinct[text])) for text in own]),
                pa.array(["".join(sorted(chunks)) for chunks in of_edited]),
                pa.array([contained(distinct[text], chunks) for text, chunks in zip(own, of_edited)]),
                pa.array([contained(distinct[text], distinct[other]) for text, other in zip(own, after)])],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next"])

    return with_next(keyed_texts(docs, id_column, text_column).where("doc_id is not null")).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
