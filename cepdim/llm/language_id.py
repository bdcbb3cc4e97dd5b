"""The language of every word and of the whole text, by a linear-chain conditional random field.

The letters of a text are cut into words.  A word speaks for a language through the weights of
its affixes and inner character n-grams and of the word itself, all hashed into one table, and
through the language of its neighbours.  Forward-backward gives every word a probability for
each language, so a text that switches between languages is labelled part by part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.sampling import is_sampled
from cepdim.llm.words import text_blocks

# Weights for n-grams and for whole words.
_GRAMS, _LEXICON = 1 << 16, 1 << 18
# Words in a chain.  A long text is labelled as several chains.
_CHAIN = 64
# A-Z to a-z, and what is neither a letter nor beyond ASCII to a space.
_FOLD = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_RANDOM = np.random.default_rng(5).integers(1, 2**62, 256).astype(np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """Weights by language: of n-grams, of words, and of moves from one word's language to the next."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    moves: np.ndarray


def fit_languages(docs: DataFrame, per_language: int = 250, longest: int = 20_000) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of each language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; rows without text or language are
    ignored.  Without any row left the result is None.  A text of more than ``longest``
    characters is represented by that many from a random place, so what is collected is bounded for each language.
    One scan counts the languages and one more takes the documents, however many languages there are.
    """
    known = docs.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    # One row for each language.
    counts = F.broadcast(known.groupBy("lang").count())
    chosen = known.join(counts, "lang").where(is_sampled("doc_id", per_language, F.col("count")))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - longest, F.lit(0)) + 1).cast("int") + 1
    found = sorted(chosen.select("doc_id", F.substring("text", start, F.lit(longest)).alias("text"), "lang").collect())
    if not found:
        return None
    return fit_field([row["text"].encode() for row in found], [row["lang"] for row in found])


def fit_field(texts: list[bytes], langs: list[str], steps: int = 30) -> LanguageModel:
    """Maximise the likelihood of the word labels by adaptive gradient steps.

    Half of the chains are spliced from two documents, so that moves between languages
    are learnt as well.
    """
    languages = sorted(set(langs))
    k = len(languages)
    words = _Words(texts)
    label = np.repeat([languages.index(x) for x in langs], words.per_text)
    size = len(label)
    if not size:
        return LanguageModel(languages, np.zeros((_GRAMS, k)), np.zeros((_LEXICON, k)), np.zeros((k, k)))
    # Chains of half the length, put side by side in random order.
    order = np.random.default_rng(6).permutation(-(-size // (_CHAIN // 2)))
    halves = [np.arange(i * (_CHAIN // 2), min(size, (i + 1) * (_CHAIN // 2))) for i in order]
    chains = _Chains(np.array([sum(map(len, halves[i : i + 2])) for i in range(0, len(halves), 2)]))
    placed = np.concatenate(halves)
    truth = np.eye(k)[label]
    model = LanguageModel(languages, np.zeros((_GRAMS, k)), np.zeros((_LEXICON, k)), np.zeros((k, k)))
    squares = [np.full_like(w, 1e-8) for w in (model.grams, model.lexicon, model.moves)]
    seen = np.zeros((k, k))
    same = chains.follows[1:]
    np.add.at(seen, (label[placed][:-1][same], label[placed][1:][same]), 1)
    for _ in range(steps):
        marginals = np.empty((size, k))
        marginals[placed], moves = chains.marginals(words.evidence(model)[placed], model.moves, True)
        error = (truth - marginals) / size
        gradients = (*words.spread(error), (seen - moves) / size)
        for weights, square, gradient in zip((model.grams, model.lexicon, model.moves), squares, gradients):
            square += gradient**2
            weights += 0.5 * gradient / np.sqrt(square)
    return model


def label_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, n_words, n_other): the language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``lang_pred`` is the
    language with the most words, ``score`` its expected share of them, and ``n_other``
    counts words that are likelier in another language.  A text that is null or has no
    letter is ``und`` with score 0, as is every text without a model; of equal languages the
    first by name counts.  Repeated rows each get their row; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _label(batches, model),
        "doc_id long, lang_pred string, score double, n_words long, n_other long",
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is mostly in one known language, with all their columns.

    Texts without a letter and those whose best language scores below ``min_score`` go.
    Without a model all rows stay.
    """

    def known(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, max_bytes=1_000_000):
            best, score, _, _ = _languages(texts, model)
            yield part.filter(pa.array((best >= 0) & (score >= min_score)))

    return docs.mapInArrow(known, docs.schema) if model else docs


def _label(batches: Iterable[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches, max_bytes=1_000_000):
        best, *numbers = _languages(texts, model)
        names = [model.languages[i] if i >= 0 else "und" for i in best]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(names, pa.string()), *map(pa.array, numbers)],
            names=["doc_id", "lang_pred", "score", "n_words", "n_other"],
        )


def _languages(texts: list[bytes | None], model: LanguageModel | None) -> tuple[np.ndarray, ...]:
    """Per text: the number of its language or -1, the score, its words, and those in other languages."""
    words = _Words([t if t and _has_letter(t) else b"" for t in texts])
    n_words = words.per_text
    best, score, n_other = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    if model and n_words.any():
        some = np.flatnonzero(n_words)
        first = (np.cumsum(n_words) - n_words)[some]
        chains = _Chains(_chain_lengths(n_words[some]))
        marginals, _ = chains.marginals(words.evidence(model), model.moves)
        share = np.add.reduceat(marginals, first) / n_words[some][:, None]
        best[some] = share.argmax(axis=1)
        score[some] = np.minimum(1.0, share.max(axis=1))
        others = marginals.argmax(axis=1) != np.repeat(best, n_words)
        n_other[some] = np.add.reduceat(others.astype(np.int64), first)
    return best, score, n_words, n_other


def _has_letter(text: bytes) -> bool:
    return bool(text.translate(_FOLD).strip()) and any(map(str.isalpha, text.decode()))


def _chain_lengths(n_words: np.ndarray) -> np.ndarray:
    """Every text as chains of ``_CHAIN`` words and a rest."""
    chains = -(-n_words // _CHAIN)
    lengths = np.full(chains.sum(), _CHAIN)
    lengths[np.cumsum(chains) - 1] = n_words - (chains - 1) * _CHAIN
    return lengths


class _Words:
    """The words of a block of texts as positions in one array of bytes."""

    def __init__(self, texts: list[bytes]):
        text = b" ".join([b"", *texts, b"  "]).translate(_FOLD)
        b = np.frombuffer(text, np.uint8)
        letter = b != 32
        edges = np.diff(letter.astype(np.int8))
        self.starts = np.flatnonzero(edges == 1) + 1
        self.lengths = np.flatnonzero(edges == -1) + 1 - self.starts
        ends = np.cumsum([len(t) + 1 for t in texts]) + 1
        self.per_text = np.diff(np.searchsorted(self.starts, np.r_[0, ends])) if texts else np.zeros(0, int)
        # The n-gram around each letter holds both neighbours; at either end of a word that is an affix.
        at = np.flatnonzero(letter)
        wide = b.astype(np.uint32)
        self.grams = ((wide[at - 1] * 961 + wide[at]) * 641 + wide[at + 1]) % _GRAMS
        self.first = np.cumsum(self.lengths) - self.lengths
        inside = np.arange(len(at)) - np.repeat(self.first, self.lengths)
        powers = np.uint64(0x9E3779B97F4A7C15) ** (inside % 64).astype(np.uint64)
        if len(at):
            hashes = np.add.reduceat(_RANDOM[b[at]] * powers, self.first)
            self.entries = (hashes >> np.uint64(40)) % np.uint64(_LEXICON)
        else:
            self.entries = np.zeros(0, np.uint64)

    def evidence(self, model: LanguageModel) -> np.ndarray:
        """The weight of every word for each language."""
        return np.add.reduceat(model.grams[self.grams], self.first) + model.lexicon[self.entries]

    def spread(self, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the words' errors for every weight of n-grams and of words."""
        by_letter = np.repeat(error, self.lengths, axis=0)
        entries = self.entries.astype(np.int64)
        grams = [np.bincount(self.grams, column, _GRAMS) for column in by_letter.T]
        lexicon = [np.bincount(entries, column, _LEXICON) for column in error.T]
        return np.stack(grams, axis=1), np.stack(lexicon, axis=1)


class _Chains:
    """Chains of neighbouring words, worked through side by side."""

    def __init__(self, lengths: np.ndarray):
        self._row = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.cumsum(lengths) - lengths
        self._column = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        self._shape = (int(lengths.max()), len(lengths))
        self.follows = self._column > 0

    def marginals(
        self, evidence: np.ndarray, moves: np.ndarray, count_moves: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: the probability of every language for each word, and expected moves."""
        k = evidence.shape[1]
        steps, chains = self._shape
        potential = np.ones((steps, chains, k))
        potential[self._column, self._row] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        real = np.zeros((steps, chains, 1), bool)
        real[self._column, self._row] = True
        move = np.exp(moves - moves.max())
        forward, backward = np.empty_like(potential), np.ones_like(potential)
        forward[0] = potential[0] / potential[0].sum(axis=1, keepdims=True)
        for i in range(1, steps):
            forward[i] = forward[i - 1] @ move * potential[i]
            forward[i] /= forward[i].sum(axis=1, keepdims=True)
        for i in range(steps - 2, -1, -1):
            ahead = (backward[i + 1] * potential[i + 1]) @ move.T
            backward[i] = np.where(real[i + 1], ahead / ahead.sum(axis=1, keepdims=True), 1.0)
        both = forward * backward
        both /= both.sum(axis=2, keepdims=True)
        expected = np.zeros((k, k))
        if count_moves:
            for i in range(steps - 1):
                after = backward[i + 1] * potential[i + 1] * real[i + 1]
                pair = forward[i][:, :, None] * move * after[:, None, :]
                total = pair.sum(axis=(1, 2), keepdims=True)
                expected += (pair / np.where(total > 0, total, 1)).sum(axis=0)
        return both[self._column, self._row], expected
