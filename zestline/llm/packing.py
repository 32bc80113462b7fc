"""Packing of token sequences by shortest-pack-first over the histogram of lengths.

Documents are cut only where a full sequence ends; what is left of them is at
most one piece shorter than a sequence each. How those pieces share sequences
depends on their lengths alone, so the plan is made on the histogram of lengths
(never more entries than a sequence has tokens) and its patterns are joined back
to the pieces by their rank among the pieces of equal length.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zestline.llm.texts import Memo, coded_pieces, keyed_texts, spread, text_slices
from zestline.llm.vocabulary import PLAIN_LETTERS, PLAIN_MARKS, vocabulary
from zestline.session import ensure_checkpoint_dir

WORDS_AT_ONCE, TEXTS_AT_ONCE = 64, 200
KNOWN_WORDS = 600_000  # whose ids a Python worker keeps
WORD_AND_MARKS = f"^(?P<word>[{PLAIN_LETTERS}]+)(?P<marks>[{PLAIN_MARKS}]*)$"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, place long"
SLOTS = "length long, first long, last long, sequence long, offset long"


class WordIds:
    """Token ids of pieces of text that hold no space or line feed, by the ``tokenizers`` library.

    The ids of all known words lie in one array; ``numbers`` gives a word's place in
    ``ends``, where its ids start. The next place is where they end.
    """

    def __init__(self, file_text: str):
        vocab = vocabulary(file_text)
        self.tokenizer, self.numbers = vocab.tokenizer, Memo(KNOWN_WORDS)
        self.ends_word = np.zeros(max(vocab.ids.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.ids.items() if token.endswith(vocab.suffix)]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Few texts at once: what the library returns takes far more room than their ids."""
        return [np.array(found.ids, "<u4") for at in range(0, len(texts), TEXTS_AT_ONCE)
                for found in self.tokenizer.encode_batch_fast(texts[at:at + TEXTS_AT_ONCE], add_special_tokens=False)]

    def keep(self, words: list[str], ids: list[np.ndarray], ends: np.ndarray) -> None:
        known = len(self.numbers)
        self.numbers.update(zip(words, range(known, known + len(ends)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        self.ids = np.concatenate([self.ids, *ids])

    def learn(self, words: list[str], other: list[str]) -> None:
        """Encode words of letters or of marks alone, many in one text and told apart by their last tokens, and other pieces."""
        if words:
            ids = np.concatenate(self.encode([" ".join(words[at:at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)]))
            self.keep(words, [ids], np.flatnonzero(self.ends_word[ids]) + 1)
        if other:
            found = self.encode(other)
            self.keep(other, found, np.cumsum([len(ids) for ids in found]))

    def pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces, one piece after the other, and how many each has."""
        parts = pc.extract_regex(pieces, WORD_AND_MARKS)
        plain = parts.is_valid()
        words = pc.if_else(plain, pc.utf8_lower(parts.field("word")), pieces).dictionary_encode()
        marks = pc.if_else(plain, parts.field("marks"), "").dictionary_encode()
        texts = [words.dictionary.to_pylist(), marks.dictionary.to_pylist()]
        self.numbers.room_for(len(texts[0]) + len(texts[1]) + 1)
        if not self.numbers:
            self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)
            self.keep([""], [], np.zeros(1, np.int64))
        other = {piece for piece in pieces.filter(pc.invert(plain)).to_pylist() if piece not in self.numbers}
        new = {text for both in texts for text in both if text not in self.numbers}
        self.learn(list(new - other), list(other))
        atoms = np.stack([np.fromiter(map(self.numbers.__getitem__, both), np.int64, len(both))[coded.indices.to_numpy()]
                          for both, coded in zip(texts, (words, marks))], axis=1)
        sizes = self.ends[atoms + 1] - self.ends[atoms]
        return self.ids[spread(self.ends[atoms].ravel(), sizes.ravel())], sizes.sum(axis=1)


@functools.lru_cache(maxsize=4)
def _word_ids(file_text: str) -> WordIds:
    return WordIds(file_text)


def histogram_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Plan sequences for ``counts[length]`` pieces of each length.

    Lengths are placed longest first, each into the sequences with the most
    room left (the shortest packs), all sequences of one pattern at a time;
    where none has room, new sequences start. Returns slots (length, first,
    last, sequence, offset): the pieces of that length with ranks first to last
    go to the sequences numbered from ``sequence`` on, at ``offset``.
    """
    open_packs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first number, how many)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = max(open_packs, default=0)
            if room >= length:
                start, many = open_packs[room].pop()
                if not open_packs[room]:
                    del open_packs[room]
            else:
                room, start, many = capacity, sequences, left
                sequences += left
            used = min(many, left)
            if used < many:
                open_packs.setdefault(room, []).append((start + used, many - used))
            slots.append((length, rank, rank + used - 1, start, capacity - room))
            if room > length:
                open_packs.setdefault(room - length, []).append((start, used))
            rank, left = rank + used, left - used
    return slots


def token_pieces(docs: DataFrame, tokenizer_text: str, capacity: int, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut it at multiples of ``capacity``.

    ``part`` is the task that made a piece and ``place`` the piece's rank among
    that task's pieces of the same length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _word_ids(shared.value), np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch, texts in text_slices(batches):
            lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            pieces, codes, offsets = coded_pieces(lists)
            ids, sizes = encoder.pieces(pieces)
            ids, sizes = np.append(ids, np.array([end_id], "<u4")), np.append(sizes, 1)
            codes = np.insert(codes.astype(np.int64), offsets[1:], len(pieces))
            starts = np.cumsum(sizes) - sizes
            tokens = ids[spread(starts[codes], sizes[codes])]
            until = np.concatenate([[0], np.cumsum(sizes[codes])])[offsets + np.arange(len(offsets))]
            doc_tokens = np.diff(until)
            cuts = -(-doc_tokens // capacity)
            start = spread(np.zeros_like(cuts), cuts) * capacity
            begin, total = np.repeat(until[:-1], cuts) + start, np.repeat(doc_tokens, cuts)
            length = np.minimum(capacity, total - start)
            raw = memoryview(tokens.tobytes())
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            place = np.empty_like(length)
            place[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered)
            place += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            doc_ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(cuts)), cuts)))
            yield pa.record_batch([doc_ids, pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                                   pa.array(total), pa.array(np.full(len(start), part, np.int32)), pa.array(place)],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"])

    return keyed_texts(docs, id_column, text_column).mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, tokenizer_text: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (tokens of its document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset in that sequence. Every token lies in
    exactly one piece, and a sequence's pieces follow each other without gaps.
    A NULL or empty text is one piece that holds the end token only; repeated
    rows are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = token_pieces(docs, tokenizer_text, capacity, end_id, id_column, text_column).checkpoint()
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    counts = {row.length: row.pieces for row in by_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = spark.createDataFrame(histogram_plan(counts, capacity), SLOTS)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(
        by_part.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")),
        ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    return ranked.join(slots, "length").where(F.col("rank").between(F.col("first"), F.col("last"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
