"""Exact BM25 top-k search over sharded inverted indexes with block-max pruning.

Documents are dealt into shards of bounded size. Each shard builds an inverted
index whose postings lie in blocks of neighbouring documents, with the greatest
contribution of every term in every block. What a shard's most frequent terms add
to the scores comes from one matrix product for many queries, as nearly every document
holds some of them. A query then reads its weightiest other terms first; the k-th best
score so far rises with every step, and the maxima of the terms that are left tell
which documents can still reach it. All others are passed over.
Term weights come from statistics over all documents, so the shards' results
merge into the exact top k.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zestline.llm.texts import Memo, coded_pieces, keyed_texts, spread, text_slices
from zestline.llm.vocabulary import PLAIN_LETTERS
from zestline.session import ensure_checkpoint_dir

K1, B = 1.2, 0.75
BLOCK = 32
SHARD_DOCUMENTS = 16_000
FIRST_POSTINGS = 5_000  # postings that a query reads before it first looks at what is reached
WHOLE_COST = 8  # what a term costs when a document is scored as a whole, in postings read
FREQUENT_TERMS = 512  # terms of a shard whose postings are kept as a matrix
QUERIES_AT_ONCE = 64
KNOWN_PIECES = 250_000  # whose terms a task keeps, beside a shard's index
ROUNDING = 1e-5  # scores that only choose documents are sums of single-precision numbers
WORD = re.compile(r"\w+")
WORD_AND_MARKS = f"^(?P<word>[{PLAIN_LETTERS}]+)[!-/:-@\\[-^`{{-~]*$"


def term_counts(texts: pa.Array, known: Memo) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term, occurrences) of each text's distinct terms, and the texts' lengths in words.

    Terms are lower-cased runs of letters and digits, as 64-bit hashes.
    """
    pieces, codes, offsets = coded_pieces(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
    plain = pc.extract_regex(pieces, WORD_AND_MARKS)
    lowered = pc.if_else(plain.is_valid(), pc.utf8_lower(plain.field("word")), pieces).dictionary_encode()
    pieces, codes = lowered.dictionary.to_pylist(), lowered.indices.to_numpy()[codes]
    known.room_for(len(pieces))
    for piece in pieces:
        if piece not in known:
            known[piece] = b"".join([(xxhash.xxh3_64_intdigest(word) >> 1).to_bytes(8, "little") for word in WORD.findall(piece.lower())])
    terms = [known[piece] for piece in pieces]
    sizes = np.fromiter(map(len, terms), np.int64, len(terms)) // 8
    starts = np.cumsum(sizes) - sizes
    distinct, numbers = np.unique(np.frombuffer(b"".join(terms), np.int64), return_inverse=True)
    owner = np.repeat(np.repeat(np.arange(len(texts)), np.diff(offsets)), sizes[codes])
    words = np.sort(owner * len(distinct) + numbers[spread(starts[codes], sizes[codes])])
    new = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])[:len(words)])
    owners, terms = np.divmod(words[new], max(len(distinct), 1))
    counts = np.diff(np.append(new, len(words)))
    return owners.astype(np.int32), distinct[terms], counts.astype(np.int32), np.bincount(owner, minlength=len(texts))


class ShardIndex:
    """The inverted index of one shard, ready for block-max search.

    Takes the documents' ``term_counts`` out of ``parts``, so that they are not held beside the index.
    """

    def __init__(self, ids: np.ndarray, parts: list[tuple[np.ndarray, ...]], average: float):
        lengths = np.concatenate([part[3] for part in parts])
        shift = np.cumsum([0, *(len(part[3]) for part in parts)])
        place = np.empty(len(ids), np.int32)
        by_length = np.argsort(lengths, kind="stable")  # documents of like length share blocks
        place[by_length] = np.arange(len(ids))
        docs = place[np.concatenate([part[0] + at for part, at in zip(parts, shift)])]
        coded = [(distinct, codes.astype(np.int32)) for distinct, codes in (np.unique(part[1], return_inverse=True) for part in parts)]
        self.terms = np.unique(np.concatenate([distinct for distinct, _ in coded]))
        terms = np.concatenate([np.searchsorted(self.terms, distinct).astype(np.int32)[codes] for distinct, codes in coded])
        del coded
        impacts = np.concatenate([part[2] for part in parts]).astype(np.float32)
        parts.clear()
        norm = (K1 * (1 - B + B * lengths[by_length] / max(average, 1e-9))).astype(np.float32)
        impacts = impacts * np.float32(K1 + 1) / (impacts + norm[docs])
        # Every document's own terms, to score it as a whole ...
        order = np.argsort(docs, kind="stable")
        docs, self.ids, self.own_terms, self.own_impacts = docs[order], ids[by_length], terms[order], impacts[order]
        self.own_starts = np.concatenate([[0], np.cumsum(np.bincount(docs, minlength=len(ids)))])
        # ... and every term's documents, with the greatest impact in each block of documents and in all of them.
        order = np.argsort(self.own_terms, kind="stable")
        self.docs, self.impacts, terms = docs[order], self.own_impacts[order], self.own_terms[order]
        del docs, impacts, order
        self.starts = np.searchsorted(terms, np.arange(len(self.terms) + 1, dtype=np.int32))
        block = self.docs // BLOCK
        entries = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (block[1:] != block[:-1])])[:len(terms)])
        self.blocks = block[entries]
        self.block_maxima = np.maximum.reduceat(self.impacts, entries) if len(entries) else np.zeros(0, np.float32)
        self.entry_starts = np.searchsorted(entries, self.starts)
        self.maxima = np.maximum.reduceat(self.impacts, self.starts[:-1]) if len(entries) else np.zeros(0, np.float32)
        self.asked = np.zeros(len(self.terms))  # the weights of the query at hand
        frequent = np.argsort(-np.diff(self.starts), kind="stable")[:FREQUENT_TERMS]
        self.column = np.full(len(self.terms), -1)  # of a frequent term in the matrix
        self.column[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent), len(ids)), np.float32)
        for row, start, end in zip(self.matrix, self.starts[frequent], self.starts[frequent + 1]):
            row[self.docs[start:end]] = self.impacts[start:end]

    def whole_scores(self, docs: np.ndarray) -> np.ndarray:
        """The scores of some documents for the query at hand."""
        sizes = self.own_starts[docs + 1] - self.own_starts[docs]
        at = spread(self.own_starts[docs], sizes)
        return np.bincount(np.repeat(np.arange(len(docs)), sizes), self.asked[self.own_terms[at]] * self.own_impacts[at], len(docs))

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids and scores of the k best documents for each query (terms, weights); equal scores go to the smaller id."""
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            known = []
            for terms, weights in queries[start:start + QUERIES_AT_ONCE]:
                at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
                found = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
                known.append((at[found], weights[found]))
            asked = np.zeros((len(known), len(self.matrix)), np.float32)
            for row, (at, weights) in zip(asked, known):
                frequent = self.column[at] >= 0
                row[self.column[at[frequent]]] = weights[frequent]
            for (at, weights), scores in zip(known, asked @ self.matrix):
                yield self.best(at, weights, scores.astype(float), k)

    def best(self, at: np.ndarray, weights: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for one query, given what its frequent terms add to every score.

        The other terms are read from the one that can add most to a score on, and every
        step raises the k-th best score, which must be reached. Once few documents can
        still get there, the block maxima of the terms that are left bound what each can
        gain, and only those that may get there are scored as a whole.
        """
        self.asked[at] = weights
        rare = self.column[at] < 0
        own, weights = at[rare], weights[rare]
        gains = weights * self.maxima[own]
        order = np.argsort(-gains, kind="stable")
        own, weights, gains = own[order], weights[order], gains[order]
        left = gains.sum() - np.cumsum(gains)  # what the terms after each one can add at most
        sizes = self.starts[own + 1] - self.starts[own]
        read = np.cumsum(sizes)
        done, reached = 0, 0.0
        while done < len(own):
            end = min(len(own), max(done + 1, int(np.searchsorted(read, 2 * read[done - 1] if done else FIRST_POSTINGS))))
            postings = spread(self.starts[own[done:end]], sizes[done:end])
            scores += np.bincount(self.docs[postings], self.impacts[postings] * np.repeat(weights[done:end], sizes[done:end]), len(scores))
            done = end
            if done < len(own) and len(scores) > k:
                reached = np.partition(scores, -k)[-k] * (1 - ROUNDING)
                hits = np.flatnonzero(scores * (1 + ROUNDING) + left[done - 1] >= reached)
                if WHOLE_COST * (self.own_starts[hits + 1] - self.own_starts[hits]).sum() < read[-1] - read[done - 1]:
                    break  # quicker than to read the terms that are left
        if done < len(own):
            many = self.entry_starts[own[done:] + 1] - self.entry_starts[own[done:]]
            entries = spread(self.entry_starts[own[done:]], many)
            gains = np.bincount(self.blocks[entries], self.block_maxima[entries] * np.repeat(weights[done:], many), -(-len(scores) // BLOCK))
            hits = hits[scores[hits] * (1 + ROUNDING) + gains[hits // BLOCK] >= reached]
        else:
            least = np.partition(scores, -k)[-k] * (1 - 2 * ROUNDING) if len(scores) > k else 0
            hits = np.flatnonzero((scores > 0) & (scores >= least))
        exact = self.whole_scores(hits)
        self.asked[at] = 0
        hits, exact = hits[exact > 0], exact[exact > 0]
        best = np.lexsort((self.ids[hits], -exact))[:k]
        return self.ids[hits[best]], exact[best]


def weighted_queries(docs: DataFrame, queries: DataFrame) -> tuple[DataFrame, int, float]:
    """(query_id, terms, weights) with global term weights, the number of documents and their average length."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(KNOWN_PIECES)
        for _, texts in text_slices(batches):
            _, terms, _, lengths = term_counts(texts, known)
            distinct, counts = np.unique(terms, return_counts=True)
            # The two totals travel as terms of their own: no term's hash is negative.
            yield pa.record_batch([pa.array(np.append(distinct, [-1, -2])),
                                   pa.array(np.append(counts, [len(texts), lengths.sum()]))], names=["term", "n"])

    def of_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(KNOWN_PIECES)
        for batch, texts in text_slices(batches):
            owner, terms, counts, _ = term_counts(texts, known)
            yield pa.record_batch([batch.column("doc_id").take(pa.array(owner)), pa.array(terms), pa.array(counts, pa.int64())],
                                  names=["query_id", "term", "times"])

    counted = docs.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).checkpoint()
    totals = {row.term: row.n for row in counted.where("term < 0").collect()}
    total, words = totals.get(-1, 0), totals.get(-2, 0)
    weight = F.col("times") * F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    terms = queries.mapInArrow(of_queries, "query_id long, term long, times long").join(counted, "term")
    packed = terms.groupBy("query_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("own"))
    return packed.select("query_id", F.col("own.term").alias("terms"), F.col("own.weight").alias("weights")), \
        total, words / max(total, 1)


def search(docs: DataFrame, queries: DataFrame, k: int = 10,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The k documents with the highest BM25 score for each query text.

    ``queries`` has the same id and text columns as ``docs``. Returns query_id,
    rank (from 1), doc_id and score. Equal scores go to the smaller id. Queries
    without a term that occurs in a document give no rows; NULL texts have no
    terms; rows that repeat a document's id are found each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = keyed_texts(docs, id_column, text_column).where("doc_id is not null")
    queries = keyed_texts(queries, id_column, text_column).where("doc_id is not null").dropDuplicates(["doc_id"])
    asked, total, average = weighted_queries(docs, queries)
    shards = max(1, -(-total // SHARD_DOCUMENTS))
    schema = "query_id long, doc_id long, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come shard by shard, each shard's documents before its queries."""
        shard, ids, parts, index, known = None, [], [], None, Memo(KNOWN_PIECES)
        for batch, texts in text_slices(batches):
            owners = batch.column("shard").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(owners) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1), len(owners)]
            found = []
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.slice(start, end - start)
                if owners[start] != shard:
                    shard, ids, parts, index = owners[start], [], [], None
                if not asks[start]:
                    ids.append(rows.column("doc_id").to_numpy())
                    parts.append(term_counts(texts.slice(start, end - start), known))
                    continue
                if not ids:
                    continue
                if index is None:
                    index = ShardIndex(np.concatenate(ids), parts, average)
                queries = [(terms.values.to_numpy(), weights.values.to_numpy()) for terms, weights in zip(rows.column("terms"), rows.column("weights"))]
                for query, (best, scores) in zip(rows.column("doc_id").to_pylist(), index.search(queries, k)):
                    found.append((np.full(len(best), query), best, scores))
            if found:
                yield pa.record_batch([pa.array(np.concatenate([one[at] for one in found])) for at in range(3)],
                                      names=["query_id", "doc_id", "score"])

    none = F.lit(None)
    held = docs.select(F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("long").alias("shard"), F.lit(False).alias("asks"),
                       "doc_id", "text", none.cast("array<long>").alias("terms"), none.cast("array<double>").alias("weights"))
    sent = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"),
                        F.col("query_id").alias("doc_id"), none.cast("string").alias("text"), "terms", "weights")
    hits = held.unionByName(sent).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "asks").mapInArrow(run, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "doc_id", "score")
