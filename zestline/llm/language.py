"""Language identification by a linear-chain conditional random field over words.

Each word of a line gets a score per language from its affixes, character
n-grams and, for frequent words, the word itself; learned transitions between
neighbouring words keep a text that switches language from flickering. The
forward-backward algorithm turns both into the probability of each language for
every word, and a document's languages are the shares of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zestline.llm.texts import (BETWEEN_WORDS, Memo, distinct_pieces, fit_in_one_task, keep_texts, keyed_texts, letters_of, spread,
                                sums_between, text_slices, words_on_lines)

UNDETERMINED = "und"
TABLE_BITS = 17
GRAMS = (2, 3, 4)  # with the marks at a word's ends these include affixes of up to three letters
CHAIN_WORDS = 1000  # longer lines are labelled in chains of so many words ...
CONTEXT_WORDS = 100  # ... which are read with so many words more on either side
KNOWN_WORDS = 300_000  # whose scores a task keeps
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Weights per hashed n-gram and lexicon word, and the transitions (log scores) between languages."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray  # sorted hashes of frequent words
    words: np.ndarray
    transitions: np.ndarray

    def scores(self, feats: WordFeatures) -> np.ndarray:
        total = np.zeros((len(feats.sizes), len(self.languages)), np.float32)
        for slots, valid in feats.grams:
            total += sums_between(self.grams[slots].astype(np.float64) * valid[:, None], feats.offsets)
        known, at = feats.in_lexicon(self.lexicon)
        total[known] += self.words[at[known]]
        return total


class WordFeatures:
    """The hashed features of distinct words, as flat arrays over all their characters."""

    def __init__(self, words: list[str]):
        marked = "".join(f"\x02{word}\x03" for word in words)
        chars = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        left = np.repeat(self.offsets[1:], self.sizes) - np.arange(len(chars))  # characters from here to the word's end
        rolled, self.grams = chars, []
        for n in range(2, max(GRAMS) + 1):
            rolled = rolled[:-1] * MIX + chars[n - 1:] if len(rolled) else rolled
            slots = np.zeros(len(chars), np.int64)
            slots[:len(rolled)] = (rolled * MIX) >> np.uint64(64 - TABLE_BITS)
            self.grams.append((slots, left >= n))
        at = np.arange(len(chars), dtype=np.uint64) - np.repeat(self.offsets[:-1], self.sizes).astype(np.uint64)
        self.hashes = sums_between((chars + MIX) * (at * MIX + np.uint64(1)) * (chars ^ MIX), self.offsets)

    def in_lexicon(self, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(lexicon, self.hashes), max(len(lexicon) - 1, 0))
        return (lexicon[at] == self.hashes if len(lexicon) else np.zeros(len(at), bool)), at


def word_posteriors(scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray,
                    want_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over many chains at once, one position of all chains a step.

    ``offsets`` bound the chains in ``scores``. Returns each word's language
    probabilities and, if wanted, the expected number of each transition.
    """
    move = np.exp(transitions)
    fit = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")  # chains longer than each position
    forward, backward = np.empty_like(fit), np.ones_like(fit)
    state = np.ones((len(starts), fit.shape[1]))
    for step in range(longest):
        at = starts[:running[step]] + step
        state = (state[:len(at)] @ move if step else state[:len(at)]) * fit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    for step in range(longest - 2, -1, -1):
        at = starts[:running[step + 1]] + step
        state = (fit[at + 1] * backward[at + 1]) @ move.T
        backward[at] = state / state.sum(axis=1, keepdims=True)
    posterior = forward * backward
    posterior /= posterior.sum(axis=1, keepdims=True)
    if not want_pairs:
        return posterior, None
    inner = np.setdiff1d(np.arange(len(fit)), offsets[1:] - 1)
    pairs = forward[inner][:, :, None] * move * (fit * backward)[inner + 1][:, None, :]
    return posterior, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_language_model(texts: list[str] | pa.Array, labels: list[str], steps: int = 12, rate: float = 0.5,
                       frequent: int = 5, decay: float = 1e-6) -> LanguageModel:
    """Fit the field to labelled texts, every word taking its text's language.

    The lines of all texts are shuffled and joined in pairs, so chains switch
    language where two lines meet and the transitions are learned from that.
    """
    languages = sorted(set(labels))
    lines = [([word for piece in regex.split(BETWEEN_WORDS, line) if (word := letters_of(piece))], languages.index(label))
             for text, label in zip(pa.array(texts, pa.string()).to_pylist(), labels) for line in text.split("\n")]
    lines = [line for line in lines if line[0]]
    order = np.random.default_rng(7).permutation(len(lines))
    lines = [lines[i] for i in order]
    words, codes, _ = distinct_pieces(pa.array([own for own, _ in lines], pa.list_(pa.string())))
    sizes = np.array([len(own) for own, _ in lines], np.int64)
    truth = np.repeat(np.array([label for _, label in lines], np.int64), sizes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    offsets = np.unique(np.concatenate([offsets[::2], offsets[-1:]]))
    feats = WordFeatures(words)
    lexicon = np.unique(feats.hashes[np.bincount(codes, minlength=len(words)) >= frequent])
    count = len(languages)
    model = LanguageModel(languages, np.zeros((1 << TABLE_BITS, count), np.float32), lexicon,
                          np.zeros((len(lexicon), count), np.float32), np.zeros((count, count)))
    if not len(truth):
        return model
    seen = np.zeros((count, count))
    inner = np.setdiff1d(np.arange(len(truth)), offsets[1:] - 1)
    np.add.at(seen, (truth[inner], truth[inner + 1]), 1)
    observed = np.eye(count)[truth]
    squares = [np.full(part.shape, 1e-3) for part in (model.grams, model.words, model.transitions)]
    owner = np.repeat(np.arange(len(words)), feats.sizes)
    known, place = feats.in_lexicon(lexicon)
    for _ in range(steps):
        posterior, pairs = word_posteriors(model.scores(feats)[codes], offsets, model.transitions, want_pairs=True)
        missing = np.stack([np.bincount(codes, (observed - posterior)[:, k], len(words)) for k in range(count)], 1)
        gradients = [np.zeros(model.grams.shape), np.zeros(model.words.shape), seen - pairs]
        for slots, valid in feats.grams:
            for k in range(count):
                gradients[0][:, k] += np.bincount(slots, missing[owner, k] * valid, 1 << TABLE_BITS)
        gradients[1][place[known]] += missing[known]
        for part, gradient, square in zip((model.grams, model.words, model.transitions), gradients, squares):
            gradient = gradient / len(truth) - decay * part
            square += gradient ** 2
            part += (rate * gradient / np.sqrt(square)).astype(part.dtype)
    return model


def train_language_model(labelled: DataFrame, per_language: int = 100, text_column: str = "text",
                         label_column: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Fit the model on whole texts of about ``per_language`` documents of each language.

    Documents are drawn by a hash of their id, at a rate that follows from each
    language's number of documents, so the sample is bounded and the same for
    any partitioning; the model is fitted to it in one task. Rows without text or label are left out.
    """
    rows = labelled.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                           F.col(label_column).alias("lang")).where("text is not null and lang is not null")
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit_language_model([], [])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    rate = F.create_map(*[F.lit(x) for lang, count in counts.items() for x in (lang, per_language / count)])
    sample = rows.where(draw < rate[F.col("lang")]).orderBy("doc_id", "text").limit(2 * per_language * len(counts))
    return fit_in_one_task(sample.select("text", F.col("lang").alias("label")), fit_language_model)


class Labeller:
    """Labels texts with one model; scores of words already seen are kept."""

    def __init__(self, model: LanguageModel):
        self.model, self.known = model, Memo(KNOWN_WORDS)

    def word_scores(self, words: list[str]) -> np.ndarray:
        self.known.room_for(len(words), sum(map(len, words)))
        new = list({word for word in words if word not in self.known})
        if new:
            self.known.update(zip(new, map(np.ndarray.tobytes, self.model.scores(WordFeatures(new)))))
        return np.frombuffer(b"".join([self.known[word] for word in words]), np.float32).reshape(len(words), -1)

    def line_posteriors(self, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each word's language probabilities, given where lines start and how many words they have.

        A long line is cut into chains that overlap. What lies beyond the
        overlap has no influence worth speaking of, so the cuts do not show.
        """
        parts = -(-sizes // CHAIN_WORDS)
        line, end = np.repeat(starts, parts), np.repeat(starts + sizes, parts)
        first = line + spread(np.zeros_like(parts), parts) * CHAIN_WORDS
        last = np.minimum(first + CHAIN_WORDS, end)
        begin = np.maximum(first - CONTEXT_WORDS, line)
        lengths = np.minimum(last + CONTEXT_WORDS, end) - begin
        at = spread(begin, lengths)
        posterior, _ = word_posteriors(scores[at], np.concatenate([[0], np.cumsum(lengths)]), self.model.transitions)
        return posterior[(at >= np.repeat(first, lengths)) & (at < np.repeat(last, lengths))]

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's share of words per language, and its number of words with letters."""
        pieces, codes, offsets = distinct_pieces(words_on_lines(texts))
        words = [letters_of(piece) for piece in pieces]
        spelled = np.fromiter(map(bool, words), bool, len(words))[codes]
        breaks = np.fromiter((piece == "\n" for piece in pieces), bool, len(pieces))[codes]
        of_text = np.repeat(np.arange(len(texts)), np.diff(offsets))[spelled]
        line = np.cumsum(breaks)[spelled] + of_text
        starts = np.flatnonzero(np.diff(line, prepend=-1))
        sizes = np.diff(np.append(starts, len(line)))
        posterior = self.line_posteriors(self.word_scores(words)[codes[spelled]], starts, sizes)
        counts = np.bincount(of_text, minlength=len(texts))
        total = np.stack([np.bincount(of_text, posterior[:, k], len(texts)) for k in range(posterior.shape[1])], 1)
        return total / np.maximum(counts, 1)[:, None], counts

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's language (its place in the model's list, -1: undetermined), that language's share, all shares."""
        if not self.model.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros((len(texts), 0))
        shares, counts = self.shares(texts)
        return (np.where(counts > 0, shares.argmax(axis=1), -1),
                np.where(counts > 0, np.minimum(shares.max(axis=1), 1.0), 0.0), shares)


def identify_languages(docs: DataFrame, model: LanguageModel,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Label every whole text with the language that most of its words have.

    Returns (doc_id, lang_pred, score, shares): score is the share of words in
    that language, shares has all of them. A text that is NULL or has no letter
    is ``und`` with score 0. Equal shares go to the first language in
    alphabetical order. One row per input row, also for repeated rows; an empty
    table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    languages = np.array([*model.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        for batch, texts in text_slices(batches):
            best, score, shares = labeller.label(texts)
            named = [list(zip(languages, own)) if at >= 0 else [] for at, own in zip(best.tolist(), shares.tolist())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score),
                                   pa.array(named, pa.map_(pa.string(), pa.float64()))],
                                  names=["doc_id", "lang_pred", "score", "shares"])

    return keyed_texts(docs, id_column, text_column).mapInArrow(
        run, "doc_id long, lang_pred string, score double, shares map<string, double>")


def with_clear_language(docs: DataFrame, model: LanguageModel, least_share: float, text_column: str = "text") -> DataFrame:
    """The rows whose text has at least ``least_share`` of its words in one language, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def chooser():
        labeller = Labeller(shared.value)

        def clear(texts: pa.Array) -> np.ndarray:
            best, score, _ = labeller.label(texts)
            return (best >= 0) & (score >= least_share)
        return clear

    return keep_texts(docs, text_column, chooser)
