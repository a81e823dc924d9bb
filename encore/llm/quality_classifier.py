"""A quality score learned from good texts and unlabelled ones.

Only texts known to be good are labelled; any other text may be good or bad.
With the share of good texts (the class prior) known, the risk on bad texts
follows from the unlabelled ones: it is the risk of calling all of them bad,
less the part that good ones contribute.  That estimate is kept from falling
below zero, where the model would only learn its labelled texts by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.linear_models import descend, sigmoid
from encore.llm.text_bytes import parts, utf8, word_hashes

SPACES, SYMBOLS, MARKS, DIGITS = (np.isin(np.arange(256), list(x)) for x in (b" \t\n\r\x0b\x0c", b"#*$%&|<>{}=~^_\\@+/", b"!?", b"0123456789"))
CAPITALS = np.isin(np.arange(256), range(65, 91))
SMALL = np.isin(np.arange(256), range(97, 123))
STOPS = np.isin(np.arange(256), list(b".,;:"))


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What each text is made of: kinds of characters for each word, word lengths, repeated words, length."""
    n_bytes = np.diff(bounds)
    words, first = word_hashes(data, bounds)
    n_words = np.maximum(np.diff(first), 1)

    def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[ends[1:]] - total[ends[:-1]]

    kinds = [per_text(kind[data], bounds) for kind in (SPACES, SYMBOLS, MARKS, DIGITS, CAPITALS, SMALL, STOPS)]
    repeats = []
    for apart in (1, 2):
        same = np.zeros(len(words), bool)
        same[apart:] = words[apart:] == words[:-apart]
        repeats.append(per_text(same, first) / n_words)
    columns = [
        *(np.log1p(20 * k / n_words) for k in kinds), kinds[4] / np.maximum(kinds[4] + kinds[5], 1),
        *(np.minimum(5 * r, 1) for r in repeats), np.log1p(n_bytes / n_words), np.log1p(n_bytes), n_words < 10,
    ]
    return np.stack(columns, axis=1).astype(np.float64)


def expanded(x: np.ndarray) -> np.ndarray:
    """The features, how far each exceeds four levels, and a constant: a piecewise linear model."""
    return np.hstack([x, *(np.maximum(x - level, 0) for level in (-1, 0, 1, 2)), np.ones((len(x), 1))])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None  # None: no text is known to be good

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(x))
        return sigmoid(expanded(np.clip((x - self.mean) / self.spread, -5, 5)) @ self.weights)


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model."""
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u = (expanded(np.clip((x - mean) / spread, -5, 5)) for x in (good, unlabelled))

    def gradient(w: np.ndarray) -> np.ndarray:
        on_good, on_all = p @ w, u @ w
        called_bad = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_good).mean()
        as_bad = sigmoid(on_all) @ u / len(u) - prior * (sigmoid(on_good) @ p) / len(p)
        if called_bad < 0:  # step back from where the risk on bad texts is impossible
            return -as_bad
        return as_bad - prior * (sigmoid(-on_good) @ p) / len(p) + 1e-4 * w

    return QualityModel(mean, spread, descend(gradient, p.shape[1], steps=1500, rate=0.05))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        x = text_features(*utf8(part.column("text")))
        yield pa.record_batch({"good": part.column("good"), "x": pa.array([row.tobytes() for row in x], pa.binary())})


def fit_quality_model(texts: DataFrame, labels: DataFrame, most: int = 10_000) -> QualityModel:
    """A model from at most about `most` good and `most` unlabelled texts, drawn by a hash of their id.

    Takes texts (doc_id, text) and labels (doc_id, quality).  The prior is the
    share of quality 1 among the labels; beyond that, only labels of good
    texts are used.  If no text at hand is known to be good, all score 0.
    """
    labels = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    known = labels.agg(F.count("*").alias("n"), F.sum((F.col("quality") == 1).cast("long")).alias("good")).first()
    unknown = QualityModel(np.zeros(0), np.zeros(0), None)
    if not known.good:
        return unknown

    def drawn(rows: DataFrame, n: int) -> DataFrame:
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(1_000_000)) < 1_000_000 * most / max(n, 1))

    texts = texts.select("doc_id", "text").where("doc_id is not null")
    good = drawn(labels.where("quality = 1"), known.good).select("doc_id").distinct()
    rows = (drawn(texts, texts.count()).select("text", F.lit(False).alias("good"))
            .union(texts.join(good, "doc_id").select("text", F.lit(True).alias("good")))
            .mapInArrow(_features, "good boolean, x binary").collect())
    x, is_good = np.array([np.frombuffer(r.x) for r in rows]), np.array([r.good for r in rows], bool)
    if is_good.all() or not is_good.any():
        return unknown
    return fit_positive_unlabelled(x[is_good], x[~is_good], min(known.good / known.n, 0.99))


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            score = model.score(text_features(*utf8(part.column("text"))))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(score)})

    return run


def score_quality(texts: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for each row, from its text alone.

    Null and empty texts get the score of an empty text.  Other columns are
    ignored.
    """
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(model), "doc_id long, score double")
