"""Restoring disguised words, and the toxicity score on held-out texts."""

from __future__ import annotations

import pytest

from encore.llm import table_jobs
from encore.llm.toxicity import Restorer, fit_toxicity_model, letter_model, score_toxicity
from tests.conftest import scale_dir

# Made up for the tests: plain sentences, some with mild insults.
PLAIN = "the harbour was quiet and the boats came home with the morning tide while people stood at the wall and talked"
RUDE = ["nitwit", "blockhead", "buffoon"]


@pytest.fixture(scope="module")
def letters(spark):
    texts = [(f"{PLAIN} {' '.join(RUDE)} stupid",)] * 40
    return letter_model(spark.createDataFrame(texts, "text string"))


@pytest.mark.parametrize("text, plain", [
    ("what a n1tw1t", "what a nitwit"), ("you b u f f o o n", "you buffoon"), ("b.l.o.c.k.h.e.a.d!", "blockhead!"),
    ("n!tw!t and 8l0ckh3ad", "nitwit and blockhead"), ("$tupid", "stupid"), ("stuuuupid people", "stupid people"), ("t@lked", "talked"),
    ("The harbour was quiet!!!", "The harbour was quiet!!!"), ("In 1984 there were 12 boats.", "In 1984 there were 12 boats."),
    ("ab39fe02c7", "ab39fe02c7"), ("", ""),
])
def test_disguised_words_are_restored(letters, text, plain):
    assert Restorer(letters).restore(text) == plain


def test_letter_model_holds_chances(letters):
    assert abs(1 - (2.718281828 ** letters.astype(float)).sum(axis=1)).max() < 1e-3


def test_disguised_insults_score_like_plain_ones(spark):
    rows = [(k, f"{PLAIN} {RUDE[k % 3] if k % 2 else 'people'} number {k}", k % 2) for k in range(240)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(texts, texts, texts.select("doc_id", "toxic"))
    tests = [(0, f"{PLAIN} n1tw1t"), (1, f"{PLAIN} b u f f o o n"), (2, PLAIN), (3, None), (4, "")]
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert min(score[0], score[1]) > 0.7 and max(score[k] for k in (2, 3, 4)) < 0.3


def test_without_toxic_labels_everything_scores_zero(spark):
    texts = spark.createDataFrame([(1, PLAIN)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(texts, fit_toxicity_model(texts, texts, labels)).collect()] == [0.0]


def test_toxicity_of_held_out_documents(spark):
    tables = scale_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    held = [(labels[r.doc_id], r.predicted) for r in table_jobs.document_toxicity(spark, tables).collect() if r.held_out and r.doc_id in labels]
    toxic, clean = [p for t, p in held if t], [p for t, p in held if not t]
    assert sum(toxic) >= 0.88 * len(toxic) and sum(clean) <= 0.01 * len(clean)
