"""A toxicity score that sees through disguised words.

Insults are often written as `1d10t`, `s t u p i d` or `looooser`.  Such
spans are taken as a noisy copy of plain words: each character stands for one
of several letters, a repeated one for a single letter, a separator for
nothing.  A Viterbi search finds the likeliest plain reading under a model of
letter sequences that is counted over the whole corpus.  A span whose best
reading is no likelier than random characters, such as a key or a checksum,
stays as it is.

The restored text is scored by how often it has telling words and word
beginnings, learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.linear_models import descend, sigmoid
from encore.llm.source_divergence import packed, word_spans
from encore.llm.storage import stored
from encore.llm.text_bytes import parts, scramble, utf8

# Letters that a character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SIGNS = re.escape("".join(STANDS_FOR))
DISGUISED = re.compile(
    rf"(?<![\w{SIGNS}])(?:"
    rf"[\w{SIGNS}](?:[ .*_-][\w{SIGNS}]){{3,}}(?!\w)"  # single characters with separators between them
    rf"|(?=[^\W\d_]*[{SIGNS}]+[\w$@])(?=[{SIGNS}]*[^\W\d_])[\w{SIGNS}]*[\w$@]"  # letters mixed with signs
    rf"|(?=\w*?([^\W\d_])\1\1)\w+)", re.IGNORECASE)  # a letter three times or more

KINDS = 28  # the end of a word, a to z, and any other letter
OTHER = KINDS - 1
CONTEXT = KINDS ** 3
KIND = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else OTHER if b >= 128 else 0 for b in range(256)], np.int32)
SWAP, REPEAT, BREAK = math.log(0.2), math.log(0.3), math.log(0.2)
RANDOM = math.log(1 / 36)
STATES = 16


def _letter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of four letters or word ends occurs."""
    total = np.zeros(CONTEXT * KINDS, np.int64)
    for part in parts(batches):
        data, _ = utf8(part.column("text"))
        kind = np.concatenate([[0, 0, 0], KIND[data], [0]])
        kind = kind[np.concatenate([[True] * 3, (kind[3:] != 0) | (kind[2:-1] != 0)])]  # one end for each word
        total += np.bincount(((kind[:-3] * KINDS + kind[1:-2]) * KINDS + kind[2:-1]) * KINDS + kind[3:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch({"run": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})


def letter_model(texts: DataFrame) -> np.ndarray:
    """The log probability of each letter or word end after any three, from all texts.

    What reaches the driver is one count for each of at most KINDS ** 4 runs.
    """
    counts = np.zeros(CONTEXT * KINDS)
    rows = texts.select("text").mapInArrow(_letter_runs, "run int, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["run"].to_numpy(int)] = rows["n"].to_numpy(float)
    chance = np.full(KINDS, 1 / KINDS)
    for letters in range(4):  # each longer context leans on the shorter one
        seen = counts.reshape(-1, KINDS ** letters, KINDS).sum(axis=0)
        shorter = np.tile(chance.reshape(-1, KINDS), (KINDS if letters else 1, 1))
        chance = (seen + 5 * shorter) / (seen.sum(axis=1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32)


class Restorer:
    """Finds the plain reading of disguised words."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model
        self.plain = lru_cache(100_000)(self._plain)

    def __reduce__(self):
        return Restorer, (self.model,)

    def _readings(self, span: str, k: int) -> list[tuple[str, float]]:
        """What the character at k may stand for, and the log chance of writing it so."""
        char = span[k]
        if char.isalpha():
            found = [(char, 0.0)]
        elif char in STANDS_FOR:
            found = [(letter, SWAP - math.log(len(STANDS_FOR[char]))) for letter in STANDS_FOR[char]]
        else:
            return [("", 0.0), (" ", BREAK)]
        repeated = k and {letter for letter, _ in found} & {span[k - 1], *STANDS_FOR.get(span[k - 1], "")}
        return [*found, ("", REPEAT)] if repeated else found

    def _plain(self, span: str) -> str:
        best: dict[int, float] = {0: 0.0}
        came: list[dict[int, tuple[int, str]]] = []
        for k in range(len(span)):
            after: dict[int, float] = {}
            back: dict[int, tuple[int, str]] = {}
            for reading, cost in self._readings(span, k):
                kind = 0 if reading == " " else ord(reading) - 96 if "a" <= reading <= "z" else OTHER
                for state, score in best.items():
                    to = state
                    if reading:
                        score += float(self.model[state, kind])
                        to = (state * KINDS + kind) % CONTEXT
                    if score + cost > after.get(to, -math.inf):
                        after[to], back[to] = score + cost, (state, reading)
            if len(after) > STATES:
                after = dict(sorted(after.items(), key=lambda x: -x[1])[:STATES])
            best = after
            came.append(back)
        state, score = max(((s, v + float(self.model[s, 0])) for s, v in best.items()), key=lambda x: x[1])
        letters = sum(c.isalnum() or c in STANDS_FOR for c in span)
        if score < RANDOM * letters:
            return span
        out = []
        for back in reversed(came):
            state, reading = back[state]
            out.append(reading)
        return "".join(reversed(out))

    def restore(self, text: str) -> str:
        """The text with its disguised words in plain letters."""
        return DISGUISED.sub(lambda m: self.plain(m.group().lower()), text)


def restored(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """The texts with disguised words in plain letters; nulls become empty, other columns stay."""
    restorer = Restorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            plain = pa.array([restorer.restore(t or "") for t in part.column("text").to_pylist()], pa.string())
            yield part.set_column(part.schema.get_field_index("text"), "text", plain)

    return texts.mapInArrow(run, texts.schema)


SHORTEST, LONGEST = 3, 8


def word_beginnings(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for the first 3 to 8 bytes of each word, and whether it goes on; and the text that each is from."""
    letter, first, size, text = word_spans(data, bounds)
    if not len(first):
        return np.zeros(0, np.uint64), text
    head, found, owner = packed(letter, first, size), [], []
    for n in range(SHORTEST, LONGEST + 1):
        some = size >= n
        found.append(scramble((head[some] >> np.uint64(8 * (8 - n))) * np.uint64(2 * LONGEST + 2) + np.uint64(2 * n) + (size[some] > n)))
        owner.append(text[some])
    return np.concatenate(found), np.concatenate(owner)


def _beginnings_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        mark, text = word_beginnings(*utf8(part.column("text")))
        toxic = np.asarray(part.column("toxic").to_numpy(zero_copy_only=False), bool)
        order = np.lexsort((text, mark))
        mark, text = mark[order], text[order]
        once = np.ones(len(mark), bool)
        once[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
        mark, is_toxic = mark[once], toxic[text[once]].astype(np.int64)
        begins = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1]])) if len(mark) else np.zeros(0, np.int64)
        n = np.diff(np.append(begins, len(mark)))
        in_toxic = np.add.reduceat(is_toxic, begins) if len(mark) else n
        yield pa.record_batch({"mark": pa.array(mark[begins].view(np.int64)), "toxic": pa.array(in_toxic), "clean": pa.array(n - in_toxic)})


@dataclass
class ToxicityModel:
    letters: np.ndarray
    marks: np.ndarray  # sorted hashes of telling word beginnings
    weights: np.ndarray | None  # None: nothing is known to be toxic

    def features(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text: which marks it has once, which more often, how many words it has, and a constant."""
        mark, text = word_beginnings(data, bounds)
        at = np.minimum(np.searchsorted(self.marks, mark), max(len(self.marks) - 1, 0))
        known = self.marks[at] == mark if len(self.marks) else np.zeros(len(mark), bool)
        n, k = len(bounds) - 1, len(self.marks)
        times = np.bincount(text[known] * k + at[known], minlength=n * k).reshape(n, k)
        return np.hstack([times > 0, times > 1, times > 3, np.log1p(np.diff(bounds))[:, None] / 10, np.ones((n, 1))]).astype(np.float32)

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(bounds) - 1)
        return sigmoid(self.features(data, bounds) @ self.weights)


def fit_toxicity_model(corpus: DataFrame, texts: DataFrame, labels: DataFrame, most: int = 5_000, most_marks: int = 400) -> ToxicityModel:
    """Letter sequences from the whole corpus, and weights from about `most` toxic and `most` clean texts at most.

    Takes corpus (text), texts (doc_id, text) and labels (doc_id, toxic: 1 or
    0).  Labelled texts are drawn by a hash of their id.  Without a toxic or
    without a clean one, every text scores 0.
    """
    letters = letter_model(corpus)
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    n = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    model = ToxicityModel(letters, np.zeros(0, np.uint64), None)
    if len(n) < 2:
        return model
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    drawn = labels.where(draw < F.when(F.col("toxic"), most / n[True]).otherwise(most / n[False]))
    # About 2 * most ids, however many labels there are: small enough to send to every task, so that no text is shuffled.
    sample = stored(restored(texts.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text"), letters))
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return model

    # How surprising it is that a mark occurs in this many toxic texts, were it as common there as in clean ones.
    p, q = F.col("toxic") / size[True], (F.col("clean") + 1) / (size[False] + 2)
    telling = (
        sample.mapInArrow(_beginnings_by_label, "mark long, toxic long, clean long")
        .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 3) & (p > 3 * q)).orderBy(F.desc(F.col("toxic") * F.log(p / q)), "mark").limit(most_marks))
    model.marks = np.sort(np.array([r.mark for r in telling.select("mark").collect()], np.int64).view(np.uint64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            x = model.features(*utf8(part.column("text"))).astype(np.float16)
            yield pa.record_batch({"toxic": part.column("toxic"), "x": pa.array([row.tobytes() for row in x], pa.binary())})

    found = sample.mapInArrow(rows, "toxic boolean, x binary").collect()
    x = np.array([np.frombuffer(r.x, np.float16) for r in found]).astype(np.float32)
    toxic = np.array([r.toxic for r in found])
    weight = np.where(toxic, n[True] / toxic.sum(), n[False] / (~toxic).sum()) / sum(n.values())

    def gradient(w: np.ndarray) -> np.ndarray:
        return ((sigmoid(x @ w.astype(np.float32)) - toxic) * weight).astype(np.float32) @ x + 1e-5 * w

    model.weights = descend(gradient, x.shape[1], steps=300, rate=0.1)
    return model


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) for each row, from its text alone.

    Null texts are scored as empty ones.  Other columns are ignored.
    """
    restorer = Restorer(model.letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            plain = pa.array([restorer.restore(t or "") for t in part.column("text").to_pylist()], pa.string())
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(model.score(*utf8(plain)), pa.float64())})

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
