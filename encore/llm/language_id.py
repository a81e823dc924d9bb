"""The language of each text: its family first, then the language within it.

A text is the mix of its letter triples.  Linear support vector machines tell
families apart, one against the rest each.  Within a family, one machine for
each two languages votes for one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.linear_models import linear_svm, sigmoid
from encore.llm.text_bytes import WORD_BYTE, parts, utf8

FEATURE_BITS = 10
FEATURES = 1 << FEATURE_BITS
UNKNOWN = "und"
DIGITS = range(48, 58)

# Families of closely related languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}
LETTER_BYTE = np.where(np.isin(np.arange(256), DIGITS), 0, WORD_BYTE).astype(np.uint32)


def letter_triples(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the square roots of its shares of letter triples, hashed to FEATURES columns, and a constant."""
    n = len(bounds) - 1
    out = np.ones((n, FEATURES + 1), np.float32)
    code = LETTER_BYTE[data]
    triple = (code[:-2] * np.uint32(961) + code[1:-1] * np.uint32(31) + code[2:]) if len(code) > 2 else code[:0]
    triple = (triple * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    text = np.repeat(np.arange(n), np.diff(bounds))
    whole = (code[1:len(triple) + 1] != 0) & (text[:len(triple)] == text[2:])
    counts = np.bincount(text[:len(triple)][whole] * FEATURES + triple[whole], minlength=n * FEATURES).reshape(n, FEATURES)
    out[:, :FEATURES] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return out


class LanguageModel:
    """Machines for families, and for each two languages of a family; without languages, every text is unknown."""

    def __init__(self, x: np.ndarray, languages: np.ndarray) -> None:
        families = np.array([FAMILY_OF.get(x, x) for x in languages])
        self.members = {f: sorted({*languages[families == f]}) for f in sorted({*families})}
        self.of_family = np.array([linear_svm(x, families == f) for f in self.members]).reshape(-1, x.shape[1]).T
        self.of_pair = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                own = np.isin(languages, (a, b))
                self.of_pair[a, b] = linear_svm(x[own], languages[own] == a)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and how sure that is, from 0 to 1."""
        if not self.members:
            return np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        margin = x @ self.of_family
        best = margin.argmax(axis=1)
        language = np.full(len(x), UNKNOWN, object)
        sure = np.ones(len(x))
        if margin.shape[1] > 1:
            rest = np.sort(margin, axis=1)
            sure = sigmoid(2 * (rest[:, -1] - rest[:, -2]))
        for k, members in enumerate(self.members.values()):
            own = np.flatnonzero(best == k)
            if not len(own):
                continue
            votes = np.zeros((len(own), len(members)))
            for a, b in combinations(range(len(members)), 2):
                first = sigmoid(4 * (x[own] @ self.of_pair[members[a], members[b]]))
                votes[:, a] += first
                votes[:, b] += 1 - first
            language[own] = np.array(members, object)[votes.argmax(axis=1)]
            if len(members) > 1:
                sure[own] *= votes.max(axis=1) / (len(members) - 1)
        return language, sure


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        x = letter_triples(*utf8(part.column("text")))
        yield pa.record_batch({"lang": part.column("lang"), "x": pa.array([row.tobytes() for row in x], pa.binary())})


def fit_language_model(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """A model learned from about `per_language` texts of each language, drawn by a hash of their text.

    Takes text and lang.  Rows without a lang or without a letter teach nothing,
    and copies of a text count once.  If nothing is left to learn from, the
    model finds every text `und`, with score 0.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, FEATURES + 1), np.float32), np.zeros(0, object))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for language, n in counts.items():
        wanted = wanted | ((F.col("lang") == language) & (draw < max(per_language, 1) / n))
    rows = labelled.where(wanted).distinct().mapInArrow(_features, "lang string, x binary").collect()
    if len({r.lang for r in rows}) < len(counts):  # few texts of a language, and none drawn
        return fit_language_model(labelled, 4 * per_language)
    return LanguageModel(np.array([np.frombuffer(r.x, np.float32) for r in rows]), np.array([r.lang for r in rows], object))


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            language, sure = model.predict(letter_triples(*utf8(part.column("text"))))
            speechless = ~np.asarray(part.column("has_letter").to_numpy(zero_copy_only=False), bool)
            language[speechless], sure[speechless] = UNKNOWN, 0.0
            yield pa.record_batch({
                **{c: part.column(c) for c in part.schema.names if c not in ("text", "has_letter")},
                "lang_pred": pa.array(language, pa.string()), "score": pa.array(sure, pa.float64()),
            })

    return run


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id with lang_pred and score (0 to 1) for each row, from its text alone.

    A text that is null or has no letter is `und` with score 0.  Other columns
    are ignored.
    """
    return texts.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    ).mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def fold(folds: int) -> Column:
    """Which of `folds` parts a document belongs to, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(-1))
