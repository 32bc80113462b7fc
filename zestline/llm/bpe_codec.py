"""Byte-pair encoding by speculation: guess tokens greedily, check them, merge only what fails.

For each distinct word, the longest vocabulary entries from left to right form
the guess. A token sequence is what byte-pair merging gives exactly when every
two neighbours stay apart if merged on their own, so one array pass over all
neighbouring pairs of a batch confirms most words. Words with a failing pair
are merged exactly. Nothing is shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zestline.llm.texts import Memo, distinct_pieces, keyed_texts, text_slices
from zestline.llm.vocabulary import GONE, PLAIN_LETTERS, Vocabulary, vocabulary

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
NEVER = int(np.iinfo(np.int64).max)
SHORT_WORD = 64

# A space followed by one word of plain letters, then at most one comma or full stop.
SPACED_WORD = re.compile(f"( ?[{PLAIN_LETTERS}]+)([.,]?)")
# A mark that no fast text holds; put before each space, it keeps the space with the word after it.
MARK = "\x01"


class PairCheck:
    """Tells for many token pairs at once whether merging leaves both tokens whole."""

    def __init__(self, vocab: Vocabulary):
        size = max(vocab.ids.values()) + 1
        self.size = size
        self.made = np.full(size, -1, np.int64)  # rank of the merge that makes a token; -1 for bytes
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for (left, right), rank in vocab.pairs.items():
            token = vocab.products[rank]
            self.made[token], self.left[token], self.right[token] = rank, left, right
        keys = np.array([left * size + right for left, right in vocab.pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array(list(vocab.pairs.values()), np.int64)[order]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Go back in time over the merges at the seam between each left and right token.

        At any time the seam lies between one symbol of the left token's right
        edge and one of the right token's left edge. A merge across it would
        have happened if its rank is below that of the merge that next takes
        the left symbol, and not above that of the one that takes the right
        symbol. The newer symbol of the two is undone at each step.
        """
        whole = np.ones(len(left), bool)
        at = np.arange(len(left))
        left_end, right_end = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(at):
            across = self.rank(left, right)
            crossed = (across < left_end) & (across <= right_end) & (across != NEVER)
            whole[at[crossed]] = False
            made_left, made_right = self.made[left], self.made[right]
            undo_left = made_left > made_right
            going = ~crossed & (np.maximum(made_left, made_right) >= 0)
            left_end = np.where(undo_left, made_left, left_end)[going]
            right_end = np.where(undo_left, right_end, made_right)[going]
            left, right = (np.where(undo_left, self.right[left], left)[going],
                           np.where(undo_left, right, self.left[right])[going])
            at = at[going]
        return whole


class Codec:
    """Encodes and decodes words; keeps the results of words already seen."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.check, self.known = vocab, PairCheck(vocab), Memo()
        self.bytes_of = {i: bytes(vocab.name_bytes[c] for c in token) for token, i in vocab.ids.items()}
        self.token_of = {word: i for i, word in self.bytes_of.items()}
        self.longest: dict[bytes, int] = {}  # by the first three bytes of a token
        for word in self.token_of:
            self.longest[word[:3]] = max(len(word), self.longest.get(word[:3], 0))
        self.special_ids = {token: vocab.tokenizer.token_to_id(token) for token in vocab.special}
        self.special = re.compile("(" + "|".join(map(re.escape, vocab.special)) + ")") if vocab.special else None

    def guess(self, word: bytes) -> list[int]:
        """The longest token at the start of the word, then of the rest, and so on."""
        tokens, start, size = [], 0, len(word)
        longest, token_of = self.longest, self.token_of
        while start < size:
            end = min(size, start + longest.get(word[start:start + 3], 2))
            while (token := token_of.get(word[start:end])) is None:
                end -= 1
            tokens.append(token)
            start = end
        return tokens

    def encode(self, words: list[bytes]) -> list[list[int]]:
        guesses = [self.guess(word) for word in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((token for guess in guesses for token in guess), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, of_pair = np.unique(flat[inside] * self.check.size + flat[inside + 1], return_inverse=True)
        whole = self.check.apart(pairs // self.check.size, pairs % self.check.size)[of_pair]
        for failed in np.unique(owner[inside[~whole]]).tolist():
            guesses[failed] = self.merged(words[failed])
        return guesses

    def merged(self, word: bytes) -> list[int]:
        """The exact tokens. Short words scan a list of ranks, which is quicker for them than a heap."""
        symbols = self.vocab.symbols(word)
        if len(word) > SHORT_WORD:
            self.vocab.merge(symbols)
            return [symbol for symbol in symbols if symbol != GONE]
        rank_of = self.vocab.pairs.get
        ranks = [rank_of(pair, NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            symbols[at:at + 2] = [self.vocab.products[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), NEVER)
        return symbols

    def words_of(self, piece: str) -> list[bytes | int]:
        """The words of a piece; special tokens come as their ids."""
        if plain := SPACED_WORD.fullmatch(piece):
            return [part.encode() for part in plain.groups() if part]
        parts = self.special.split(piece) if self.special else [piece]
        return [word for part in parts if part
                for word in ([self.special_ids[part]] if part in self.special_ids else self.vocab.words(part))]

    def pieces(self, pieces: list[str]) -> list[tuple[int, str, bytes]]:
        """For each piece: its number of tokens, its ids as text and the bytes that its ids decode to."""
        found = [self.words_of(piece) for piece in pieces]
        new = list({word for words in found for word in words if word not in self.known})
        self.known.room_for(len(new))
        new = list({word for words in found for word in words if word not in self.known})
        named = [word for word in new if isinstance(word, int)]
        spelled = [word for word in new if not isinstance(word, int)]
        names = {i: token.encode() for token, i in self.special_ids.items()}
        for word in named:
            self.known[word] = (1, str(word), names[word])
        for word, ids in zip(spelled, self.encode(spelled)):
            self.known[word] = (len(ids), ",".join(map(str, ids)), b"".join([self.bytes_of[i] for i in ids]))
        return [self.known[words[0]] if len(words) == 1 else
                (sum(self.known[w][0] for w in words), ",".join([self.known[w][1] for w in words]),
                 b"".join([self.known[w][2] for w in words])) for words in found]


@functools.lru_cache(maxsize=4)
def _codec(file_text: str) -> Codec:
    return Codec(vocabulary(file_text))


def _lists_of_pieces(texts: pa.Array, codec: Codec) -> pa.ListArray:
    """Cut texts before the spaces that start a word.

    Where white space meets white space, or a text holds a special token or the
    mark, a cut could part what the file's rules keep together: such a text
    stays in one piece.
    """
    joined = pc.match_substring_regex(texts, r" [\s\x0b\x{85}\pZ]|" + MARK)
    for token in codec.special_ids:
        joined = pc.or_(joined, pc.match_substring(texts, token))
    marked = pc.if_else(joined, texts, pc.replace_substring(texts, " ", MARK + " "))
    lists = pc.split_pattern(marked, MARK)
    if pc.any(joined).as_py():
        whole = joined.to_pylist()
        lists = pa.array([[text] if keep else cut for keep, text, cut
                          in zip(whole, texts.to_pylist(), lists.to_pylist())], pa.list_(pa.string()))
    return lists


def encode_and_decode(docs: DataFrame, tokenizer_text: str,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each document with a byte-level BPE file and decode the ids again.

    ``tokenizer_text`` is the file's JSON text. One row per input row: doc_id,
    n_tokens, and the SHA-256 of the decimal ids joined by commas and of the
    decoded text. A NULL text counts as empty; repeated rows are encoded each;
    an empty table gives no rows. Use :class:`Codec` for the ids themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch, texts in text_slices(batches):
            pieces, codes, offsets = distinct_pieces(_lists_of_pieces(texts, codec))
            done = codec.pieces(pieces)
            counts = np.fromiter((one[0] for one in done), np.int64, len(done))
            ids, decoded = [one[1] for one in done], [one[2] for one in done]
            rows = []
            for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
                own = codes[start:end]
                own = own[counts[own] > 0]
                at = own.tolist()
                text = b"".join([decoded[i] for i in at]).decode("utf-8", "replace")
                rows.append((int(counts[own].sum()),
                             hashlib.sha256(",".join([ids[i] for i in at]).encode()).hexdigest(),
                             hashlib.sha256(text.encode()).hexdigest()))
            tokens, of_ids, of_text = zip(*rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(of_ids),
                                   pa.array(of_text)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return keyed_texts(docs, id_column, text_column).mapInArrow(run, SCHEMA)
