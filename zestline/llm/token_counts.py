"""Token counts by byte-pair merging, without producing token ids.

A word of n bytes starts as n symbols and every merge removes one, so its
token count is n minus the merges. Each task merges a distinct word once and
adds the counts up per document; nothing is shuffled.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zestline.llm.texts import Memo, distinct_pieces, keyed_texts, sums_between, text_slices
from zestline.llm.vocabulary import PLAIN_WORD, Vocabulary, vocabulary

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class WordCounter:
    """Counts the tokens of pieces of text that hold no space or line feed."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.counts = vocab, Memo()
        self.special = re.compile("|".join(map(re.escape, vocab.special)) or r"(?!)")

    def word(self, word: bytes) -> int:
        count = self.counts.get(word)
        if count is None:
            count = self.counts[word] = len(word) - self.vocab.merge(self.vocab.symbols(word))
        return count

    def piece(self, piece: str) -> int:
        if plain := PLAIN_WORD.fullmatch(piece):
            letters, marks = plain.groups()
            return self.word(letters.lower().encode()) + (self.word(marks.encode()) if marks else 0)
        specials = len(self.special.findall(piece))
        return specials + sum(self.word(word) for part in self.special.split(piece) if part
                              for word in self.vocab.words(part))


@functools.lru_cache(maxsize=4)
def _counter(file_text: str) -> WordCounter:
    return WordCounter(vocabulary(file_text))


def count_tokens(docs: DataFrame, tokenizer_text: str, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count each document's tokens under a word-level BPE file that drops white space.

    ``tokenizer_text`` is the file's JSON text. One row per input row:
    (doc_id, n_bytes, n_tokens, over_limit), where ``over_limit`` tells that a
    document has more than ``limit`` tokens. A NULL text counts as empty (0
    bytes, 0 tokens); repeated rows are counted each; an empty table gives no
    rows. Strings of special tokens inside a text count as one token each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch, texts in text_slices(batches):
            lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            pieces, codes, offsets = distinct_pieces(lists)
            counter.counts.room_for(len(pieces))
            counts = np.fromiter(map(counter.piece, pieces), np.int64, len(pieces))
            tokens = sums_between(counts[codes], offsets)
            yield pa.record_batch([batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()),
                                   pa.array(tokens), pa.array(tokens > limit)],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return keyed_texts(docs, id_column, text_column).mapInArrow(count, SCHEMA)
