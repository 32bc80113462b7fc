"""Arrow helpers shared by the text operators.

Long-tailed text repeats its words: an operator that works per word first maps
a batch of texts to its distinct pieces, does the work once for each of them,
and spreads the results back over the texts with array operations.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
MEMO_ENTRIES = 800_000
MEMO_LETTERS = 50_000_000
BETWEEN_WORDS = r"[^\p{L}\p{M}\n]+"


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the id and the text, under fixed names, so other columns cannot clash."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str | int = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches where their texts pass ``limit`` bytes; yield each cut and its texts (NULL: empty).

    One text longer than the limit forms a slice of its own. Spark uses a Python
    worker for many tasks, so memory that Arrow keeps goes back to the system at the end.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start), texts.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def keep_texts(docs: DataFrame, text_column: str, chooser: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows, with all their columns, whose text is chosen; nothing is shuffled.

    ``chooser`` is called once a task and gives the function from texts (NULL:
    empty) to booleans. Only the texts go to Python, and one boolean each comes back.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chosen = chooser()
        for column in columns:
            batch = pa.record_batch([column], names=["text"])
            found = [chosen(texts) for _, texts in text_slices(iter([batch]), limit=SLICE_BYTES // 2)]
            yield pa.array(np.concatenate(found) if found else [], pa.bool_())

    return docs.where(F.arrow_udf(run, "boolean")(F.col(text_column).cast("string")))


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Array, list], Any]) -> Any:
    """Call ``fit`` with the texts and labels of a bounded sample in one task; only the model reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [pa.array([], pa.string())], []
        for batch in batches:
            texts.append(batch.column("text").cast(pa.string()))
            labels += batch.column("label").to_pylist()
        yield pa.record_batch([pa.array([pickle.dumps(fit(pa.concat_arrays(texts), labels))], pa.binary())], names=["model"])

    fitted = sample.coalesce(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit(pa.array([], pa.string()), [])  # an empty sample may have no task


def coded_pieces(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct strings of a list column, each item's index into them, and the lists' offsets."""
    coded = lists.flatten().dictionary_encode()
    offsets = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=offsets[1:])
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), offsets


def distinct_pieces(lists: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """As ``coded_pieces``, with Python strings."""
    pieces, codes, offsets = coded_pieces(lists)
    return pieces.to_pylist(), codes, offsets


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each [offsets[i], offsets[i + 1]), also over empty ranges."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def words_on_lines(texts: pa.Array) -> pa.ListArray:
    """Texts split at everything that is no letter; each line feed stays as an item of its own.

    Marks that belong to a letter, such as combining accents, do not split a word.
    """
    return pc.split_pattern(pc.replace_substring(pc.replace_substring_regex(texts, BETWEEN_WORDS, " "), "\n", " \n "), " ")


def letters_of(piece: str) -> str:
    """The lower-cased letters of a piece, without marks and white space."""
    return piece.lower() if piece.isalpha() else "".join(filter(str.isalpha, piece)).lower()


class Memo(dict):
    """Results already computed in this worker; emptied when full, so its memory is bounded."""

    def __init__(self, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.entries, self.letters = entries, 0

    def room_for(self, more: int, letters: int = 0) -> None:
        """Make room for ``more`` entries whose keys have so many letters together."""
        self.letters += letters
        if len(self) + more > self.entries or self.letters > MEMO_LETTERS:
            self.clear()
            self.letters = letters
