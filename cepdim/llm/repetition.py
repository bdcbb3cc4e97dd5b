"""Quality rules on word counts and on the repeated passages of a text.

Repeated passages are found with a suffix array over the words of the text.
Neighbours in it share the longest prefixes, so the deepest interval of common
prefixes that holds a suffix gives the longest passage that starts there and
occurs elsewhere too.  These passages are the maximal repeats; the union of
their spans tells how much of the text is repeated, in time close to linear in
its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cepdim.llm.words import text_blocks, word_hashes

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the quality rules; a text beyond any of them is rejected.

    Passages of at least ``passage_words`` words that occur more than once count
    as repeated.  They may cover ``max_repeated`` of the words, and none may be
    longer than ``max_passage`` of the text.  The first two limits are on the number of
    words and on the share of words in repeated three-word windows.
    """

    min_words: int = 50
    max_window_percent: int = 50
    passage_words: int = 8
    max_repeated: float = 0.4
    max_passage: float = 0.2


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, repeated_words long, longest_repeat long"
)


def score_repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Word counts, repetition measures and the verdict of every document of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Columns:
    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, how many of
    ``# * $ % & | < >``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that occur twice or more;
    ``repeated_words``, words in longer repeated passages; ``longest_repeat``, words
    in the longest one; ``base_failed`` for the limits on words and windows;
    ``kept``.  A null text counts as empty and is rejected.  Repeated rows each get
    their row; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _score(batches, rules), SCHEMA)


def drop_repetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            yield part.filter(pa.array(_measures(texts, rules)["kept"]))

    return docs.mapInArrow(passing, docs.schema)


def _score(batches: Iterable[pa.RecordBatch], rules: RepetitionRules) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches):
        columns = {"doc_id": part.column(0), **{k: pa.array(v) for k, v in _measures(texts, rules).items()}}
        yield pa.RecordBatch.from_pydict({name.split()[0]: columns[name.split()[0]] for name in SCHEMA.split(", ")})


def _measures(texts: list[bytes | None], rules: RepetitionRules) -> dict[str, np.ndarray | list[int]]:
    texts = [t or b"" for t in texts]
    words = [t.split() for t in texts]
    n_words = np.array([len(w) for w in words])
    reach = longest_repeats([word_hashes(w) for w in words])
    windows = _covered(np.where(reach >= 3, 3, 0), n_words)
    passages = np.where(reach >= rules.passage_words, reach, 0)
    repeated, longest = _covered(passages, n_words), _per_text(np.maximum, passages, n_words)
    failed = (n_words < rules.min_words) | (100 * windows > rules.max_window_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": [len(t.decode()) - len(t) + len(t.translate(None, _SPACE)) for t in texts],
        "n_symbols": [len(t) - len(t.translate(None, _SYMBOLS)) for t in texts],
        "n_dup_lines": [_repeated_lines(t) for t in texts],
        "n_repeat_words": windows,
        "base_failed": failed,
        "kept": ~failed & (repeated <= rules.max_repeated * n_words) & (longest <= rules.max_passage * n_words),
        "repeated_words": repeated,
        "longest_repeat": longest,
    }


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _covered(lengths: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in a span [i, i + lengths[i])."""
    at = np.arange(len(lengths))
    covered = np.maximum.accumulate(at + lengths) > at if len(at) else at.astype(bool)
    return _per_text(np.add, covered.astype(np.int64), n_words)


def _per_text(reduce: np.ufunc, values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(n_words), np.int64)
    some = n_words > 0
    if some.any():
        out[some] = reduce.reduceat(values, (np.cumsum(n_words) - n_words)[some])
    return out


def longest_repeats(texts: list[np.ndarray]) -> np.ndarray:
    """For each word of each text, the length of the longest passage that starts there and
    also starts elsewhere in the same text.

    All texts of a block are sorted together by prefix doubling: suffixes are ranked
    by their first word, then by 2, 4, 8 ... words, and those already alone
    with their prefix are not sorted again.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    n = int(sizes.sum())
    if not n:
        return np.zeros(0, np.int64)
    end = np.repeat(np.cumsum(sizes), sizes)  # the end of the text that a word lies in
    words = np.unique(np.concatenate(texts), return_inverse=True)[1]
    # Ranks start with the text, so passages of different texts never match.
    order = np.argsort(end * (n + 1) + words)
    key = (end * (n + 1) + words)[order]
    rank = np.empty(n, np.int64)
    first = np.r_[True, key[1:] != key[:-1]]
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, width = [rank.astype(np.int32)], 1
    active = order[~(first & np.r_[first[1:], True])]
    while len(active):
        follower = np.where(active + width < end[active], active + width, -1)
        key = rank[active] * (n + 1) + np.where(follower >= 0, rank[follower] + 1, 0)
        by_key = np.argsort(key)
        active, key = active[by_key], key[by_key]
        old = rank[active]
        at = np.arange(len(active))
        start = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        first = np.r_[True, key[1:] != key[:-1]]
        rank = rank.copy()
        rank[active] = old + np.maximum.accumulate(np.where(first, at, 0)) - start
        levels.append(rank.astype(np.int32))
        width *= 2
        active = active[~(first & np.r_[first[1:], True])]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    shared = _common_prefix(suffixes[:-1], suffixes[1:], levels, end)
    reach = np.empty(n, np.int64)
    reach[suffixes] = np.maximum(np.r_[0, shared], np.r_[shared, 0])
    return reach


def _common_prefix(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray], end: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, from the ranks by 1, 2, 4 ... words."""
    length = np.zeros(len(a), np.int64)
    live = np.flatnonzero(levels[0][a] == levels[0][b])
    stop_a, stop_b = end[a], end[b]
    for level in range(len(levels) - 1, -1, -1):
        x, y = a[live] + length[live], b[live] + length[live]
        inside = (x < stop_a[live]) & (y < stop_b[live])
        same = np.zeros(len(live), bool)
        same[inside] = levels[level][x[inside]] == levels[level][y[inside]]
        length[live[same]] += 1 << level
    return length
