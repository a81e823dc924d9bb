"""Each operator applied to its whole table, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.html_text import extract_main_text
from encore.llm.jaccard_join import jaccard_join
from encore.llm.language_id import fit_language_model, fold, identify_languages
from encore.llm.license_scan import scan_licenses
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.merkle_manifest import dataset_manifest, folded, proof_digest, row_digest
from encore.llm.packing import pack_documents
from encore.llm.quality_classifier import fit_quality_model, score_quality
from encore.llm.quality_rules import quality_rules as judge_quality
from encore.llm.source_divergence import source_divergence
from encore.llm.source_mixing import mix_sources
from encore.llm.toxicity import fit_toxicity_model, score_toxicity
from encore.llm.vector_near_dedup import near_duplicate_vectors

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
GOOD_FROM = 0.3
TOXIC_FROM = 0.7
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _table(spark, sf_dir, "documents")
    model = fit_language_model(documents.where((fold(4) >= 0) & (fold(4) != 2)))
    return identify_languages(documents, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"))


def language_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document belongs in a corpus with set shares of languages."""
    documents = _table(spark, sf_dir, "documents")
    return mix_sources(documents, documents.withColumn("domain", F.col("lang")), LANGUAGE_WEIGHTS)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word runs."""
    return jaccard_join(_table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents name or give notice of, surest first in the score."""
    named = F.col("n_names") > 0
    sure = F.aggregate("notices", F.lit(0.0), lambda most, n: F.greatest(most, 1 - n.errors / (n.end - n.start)))
    labels = F.array_union("names", F.transform("notices", lambda n: n.label))
    return scan_licenses(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
        F.array_join("names", ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(named, F.lit(1.0)).otherwise(sure).alias("score"), "notices")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for each document, learned from four fifths of the labels."""
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = fit_quality_model(documents.where(fold(5) > 0), labels.where(fold(5) > 0))
    return score_quality(documents, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether they keep it."""
    return judge_quality(_table(spark, sf_dir, "documents")).drop("cleaned")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of the same label that point the same way."""
    return near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and a checksum of the rest."""
    return drop_repeated_lines(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(_table(spark, sf_dir, "pages"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents' Merkle tree, and whether each proof still holds after a fifth of the texts lost their capitals."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(tampered, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    found_leaf = row_digest([text if c == "text" else F.col(c) for c in DOCUMENT_FIELDS])
    manifest = dataset_manifest(_table(spark, sf_dir, "documents"), "doc_id", "source", DOCUMENT_FIELDS, {"found_leaf": found_leaf})
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("found_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labels."""
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = fit_toxicity_model(documents, documents.where(fold(3) != 1), labels.where(fold(3) != 1))
    return score_toxicity(documents, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return source_divergence(_table(spark, sf_dir, "documents"))
