"""Text quality from trusted good texts and unlabelled web text (positive-unlabelled learning).

No text has to be known as bad.  With the share of good texts among all texts, the class
prior, the risk of a classifier on bad texts follows from unlabelled and good ones; since a risk is
never negative, an estimate below zero is a sign of overfitting and is driven back up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.sampling import bounded_sample
from cepdim.llm.words import text_blocks

_LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class QualityModel:
    """A linear model on standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features - self.mean) / self.scale @ self.weights + self.bias)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> QualityModel | None:
    """Fit on about ``sample`` trusted texts and as many unlabelled ones.

    ``docs`` (``doc_id``, ``text``) are the texts to learn from.  ``labels`` (``doc_id``,
    ``quality``) marks trusted ones with 1; the share of 1 among its rows estimates the
    class prior, and that is all that other labels are used for.  Rows with a null label
    are ignored.  Without a trusted text the result is None.
    """
    known = labels.where("quality is not null").select("doc_id", "quality")
    prior, trusted = known.agg(F.avg("quality"), F.sum("quality")).first()
    if not trusted:
        return None
    positive = bounded_sample(known.where("quality = 1"), "doc_id", sample, int(trusted))
    unlabelled = bounded_sample(docs.select("doc_id"), "doc_id", sample)
    # About twice ``sample`` ids, so they fit a broadcast.
    chosen = positive.select("doc_id", F.lit(True).alias("trusted")).unionByName(
        unlabelled.select("doc_id", F.lit(False).alias("trusted"))
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("trusted", "text")
        .mapInArrow(_featurize, "trusted boolean, features array<float>")
        .toArrow()
    )
    if not rows.num_rows:
        return None
    features = np.stack(rows.column("features").to_pylist()).astype(np.float64)
    trusted_rows = rows.column("trusted").to_numpy()
    if not trusted_rows.any() or trusted_rows.all():
        return None
    return fit_non_negative_risk(features[trusted_rows], features[~trusted_rows], min(float(prior), 0.99))


def fit_non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03
) -> QualityModel:
    """Minimise the non-negative unbiased risk under the logistic loss by gradient steps (Adam)."""
    together = np.concatenate([positive, unlabelled])
    mean, scale = together.mean(axis=0), together.std(axis=0) + 1e-3
    p, u = (np.c_[(x - mean) / scale, np.ones(len(x))] for x in (positive, unlabelled))
    w, m, v = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        # Gradients of the risk as good (of trusted texts) and as bad (of both).
        good = -prior * (p.T @ _sigmoid(-at_p)) / len(p)
        bad = u.T @ _sigmoid(at_u) / len(u) - prior * (p.T @ _sigmoid(at_p)) / len(p)
        risk_bad = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        gradient = (good + bad if risk_bad >= 0 else -bad) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score): the probability that each whole text is good.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text scores
    as an empty one.  Without a model every score is 0.5.  Repeated rows each get their
    row; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score(batches, model), "doc_id long, score double"
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches):
        features = pa.array(list(text_features(texts)), pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([part.column(0), features], names=["trusted", "features"])


def _score(batches: Iterable[pa.RecordBatch], model: QualityModel | None) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches):
        scores = model.scores(text_features(texts)) if model else np.full(len(texts), 0.5)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["doc_id", "score"])


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """A row for each text: how often each ASCII character occurs, and the shape of its words."""
    rows = np.zeros((len(texts), 128 + 8))
    for row, text in zip(rows, texts):
        text = text or b""
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        n = max(1, len(text))
        row[:128] = np.log1p(1000 * counts[:128] / n)
        letters = len(text) - len(text.translate(None, _LETTERS))
        capitals = counts[65:91].sum()
        spaces = counts[32] + counts[9:14].sum()
        words = text.split()
        row[128:] = (
            counts[128:].sum() / n,
            capitals / max(1, letters),
            letters / n,
            (len(text) - spaces) / (len(words) + 1),
            len(set(words)) / (len(words) + 1),
            np.log1p(len(words)),
            counts[10] / (len(words) + 1),
            # Words that only repeat the one before them.
            np.log1p(1000 * sum(map(eq, words, words[1:])) / (len(words) + 1)),
        )
    return rows
