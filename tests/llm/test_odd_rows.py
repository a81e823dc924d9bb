"""Every operator and stage on null, empty, long, repeated and clashing input, and on empty tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm.html_text import extract_main_text
from encore.llm.jaccard_join import jaccard_join
from encore.llm.language_id import fit_language_model, identify_languages
from encore.llm.license_scan import scan_licenses
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.merkle_manifest import dataset_manifest
from encore.llm.packing import pack_documents
from encore.llm.quality_classifier import fit_quality_model, score_quality
from encore.llm.quality_rules import keep_good_documents, quality_rules
from encore.llm.source_divergence import source_divergence
from encore.llm.source_mixing import mix_sources
from encore.llm.toxicity import fit_toxicity_model, score_toxicity
from encore.llm.vector_near_dedup import near_duplicate_vectors

# Columns named like ones that the operators make.
CLASHING = ("id", "n_words", "n_lines", "lines", "words", "block", "node", "copies", "rules", "score", "of_document")
ENGLISH = "the small boat went out to sea before the sun had risen over the hills and the town"
FRENCH = "le petit bateau est parti en mer avant que le soleil soit monté sur les collines et la ville"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ROWS = [
    (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t", "en", "a", 3), (4, ENGLISH, "en", "a", 84),
    (5, ENGLISH, "en", "a", 84), (5, ENGLISH, "en", "a", 84), (None, ENGLISH, "en", "a", 84), (6, FRENCH, "fr", None, 90),
    (7, "\u0000 � ßİ 中文 <|endoftext|>", None, "b", 1), (8, "word " * 60_000, "en", "b", 300_000),
    (9, " ".join(map(str, range(50_000))), "en", "b", 288_889),
]


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("taken") for c in CLASHING})


def languages(docs):
    known = docs.sparkSession.createDataFrame([(ENGLISH, "en"), (FRENCH, "fr")], "text string, lang string")
    return identify_languages(docs, fit_language_model(known))


def quality(docs):
    known = docs.sparkSession.createDataFrame([(1, ENGLISH), (2, "!!! $$$ !!!")], "doc_id long, text string")
    labels = docs.sparkSession.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    return score_quality(docs, fit_quality_model(known, labels))


def mixture(docs):
    return mix_sources(docs, docs.withColumn("domain", F.col("lang")), {"en": 0.5, "fr": 0.5})


def toxicity(docs):
    known = docs.sparkSession.createDataFrame([(k, f"{ENGLISH} {k % 2 * 'nitwit'}") for k in range(20)], "doc_id long, text string")
    return score_toxicity(docs, fit_toxicity_model(docs, known, known.selectExpr("doc_id", "doc_id % 2 as toxic")))


def manifest(docs):
    return dataset_manifest(docs, "doc_id", "source", ["doc_id", "text"])


OPERATORS = {
    "toxicity": (toxicity, 11), "manifest": (manifest, 11), "divergence": (source_divergence, None),
    "languages": (languages, 11), "packing": (pack_documents, None), "mixture": (mixture, 10), "near duplicates": (jaccard_join, 9),
    "licences": (scan_licenses, 11), "quality": (quality, 11), "rules": (quality_rules, 11), "lines": (drop_repeated_lines, 11),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_documents(spark, name):
    operator, rows = OPERATORS[name]
    found = operator(documents(spark, ROWS)).collect()
    assert rows is None or len(found) == rows
    assert not any(isinstance(v, float) and math.isnan(v) for row in found for v in row)
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_documents(spark, name, stage):
    for rows in (ROWS, []):
        docs = documents(spark, rows)
        left = stage(spark, docs, "")
        if (name, stage) != corpus_pipeline.STAGES[-1]:
            assert left.dtypes == docs.dtypes
        assert bool(left.collect()) == bool(rows)


def test_near_duplicate_stage_keeps_one_of_each_group_and_rows_without_id(spark):
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, ROWS[3:5] + ROWS[6:8]), "")
    assert sorted(str(r.doc_id) for r in left.collect()) == ["4", "6", "None"]


def test_without_labels_classifiers_give_a_fixed_result(spark):
    docs, labels = documents(spark, ROWS), spark.createDataFrame([(1, None), (99, 1)], "doc_id long, quality int")
    model = fit_language_model(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, model).collect()} == {("und", 0.0)}
    assert {r.score for r in score_quality(docs, fit_quality_model(docs, labels)).collect()} == {0.0}


def test_kept_documents_have_their_columns(spark):
    docs = documents(spark, ROWS)
    assert keep_good_documents(docs).columns == docs.columns


def test_odd_vectors_and_pages(spark):
    vectors = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1), (6, [1.0, 1.0], None),
               (7, [1.0, 1.0], 1), (8, [2.0, 2.0], 1), (8, [2.0, 2.0], 1), (9, [1.0, 1.0, 1.0], 1), (None, [1.0, 1.0], 1), (10, [1e30, 1e30], 1)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("taken"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame).collect()}
    assert found == {**{k: (0, k, True) for k in (1, 2, 3, 4, 5, 6, 9)}, 7: (2, 7, True), 8: (2, 7, False), 10: (2, 7, False)}
    assert near_duplicate_vectors(frame.limit(0)).collect() == []
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "u", "<p"), (2, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages.withColumn("text", F.lit(1))).collect()] == [""] * 4
    assert extract_main_text(pages.limit(0)).collect() == []
