"""Byte-pair vocabularies read from ``tokenizers`` JSON files.

The JSON text (about 2 MB, whatever the corpus) is read where the job is
started and broadcast, so executors need no copy of the file.
"""

from __future__ import annotations

import functools
import json
import os
import re
from heapq import heapify, heappop, heappush

from tokenizers import Tokenizer

GONE = -1

# Letters that lower-casing and canonical composition turn into one letter each: ASCII, Latin-1 and
# Latin Extended-A but for the dotted capital I.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
# ASCII punctuation without the apostrophe that starts a contraction.
PLAIN_MARKS = r"!-&(-/:-@\[-`{-~"
PLAIN_WORD = re.compile(f"([{PLAIN_LETTERS}]+)([{PLAIN_MARKS}]*)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _printable_bytes() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    names = {byte: chr(byte) for byte in shown} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}
    return [names[byte] for byte in range(256)]


class Vocabulary:
    """Symbols and merge ranks of one byte-level BPE file.

    ``pairs[(left, right)]`` is a merge's rank; ``products[rank]`` the symbol it
    makes. Symbols are the file's token ids.
    """

    def __init__(self, text: str):
        model = json.loads(text)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.byte_names = _printable_bytes()
        self.name_bytes = {name: byte for byte, name in enumerate(self.byte_names)}
        self.inner = [self.ids.get(name, GONE) for name in self.byte_names]
        self.final = [self.ids.get(name + self.suffix, GONE) for name in self.byte_names]
        self.merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self.pairs = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(self.merges)}
        self.products = [self.ids[a + b] for a, b in self.merges]
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def symbols(self, word: bytes) -> list[int]:
        """The symbols that merging starts from: one a byte, the last marked as the word's end."""
        return [*(self.inner[byte] for byte in word[:-1]), self.final[word[-1]]]

    def merge(self, symbols: list[int]) -> int:
        """Merge adjacent pairs in place, lowest rank first and leftmost among equals.

        Pairs wait in a heap and symbols form a linked list, so a word of n
        bytes takes n log n steps. A merged pair leaves its product at its
        left place and GONE at its right one. Returns the number of merges.
        """
        pairs, size, merged = self.pairs, len(symbols), 0
        waiting = [(rank, at) for at in range(size - 1)
                   if (rank := pairs.get((symbols[at], symbols[at + 1]))) is not None]
        if not waiting:
            return 0
        heapify(waiting)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while waiting:
            rank, left = heappop(waiting)
            right = after[left]
            if right >= size or pairs.get((symbols[left], symbols[right])) != rank:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = self.products[rank], GONE
            merged += 1
            after[left] = follower = after[right]
            after[right] = size
            if follower < size:
                before[follower] = left
                if (rank := pairs.get((symbols[left], symbols[follower]))) is not None:
                    heappush(waiting, (rank, left))
            if (leader := before[left]) >= 0 and (rank := pairs.get((symbols[leader], symbols[left]))) is not None:
                heappush(waiting, (rank, leader))
        return merged

    def words(self, text: str) -> list[bytes]:
        """The words of text without special tokens, as the file's own rules normalise and split it."""
        rules = self.tokenizer
        if rules.normalizer is not None:
            text = rules.normalizer.normalize_str(text)
        return [bytes(self.name_bytes[name] for name in word)
                for word, _ in rules.pre_tokenizer.pre_tokenize_str(text)]


@functools.lru_cache(maxsize=4)
def vocabulary(text: str) -> Vocabulary:
    """One Vocabulary for each file and Python worker."""
    return Vocabulary(text)
