"""From raw documents to training sequences, one stage after the other.

Each stage takes the documents that the one before it left and gives back
documents, until the last one packs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.jaccard_join import jaccard_join
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.packing import pack_documents
from encore.llm.quality_rules import keep_good_documents
from encore.llm.source_mixing import mix_sources, mixed_documents
from encore.llm.table_jobs import LANGUAGE_WEIGHTS
from encore.session import work_dir


def _like(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """Changed documents with the columns of `documents`, their length counted anew."""
    return changed.select(*[
        F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in documents.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are no text, and documents that fail the rules."""
    return _like(docs, keep_good_documents(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that many documents repeat."""
    return _like(docs, drop_repeated_lines(docs, counts=False))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    repeated = jaccard_join(docs).where("doc_id <> group_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the shares of languages are met."""
    return mixed_documents(docs, mix_sources(docs, docs.withColumn("domain", F.col("lang")), LANGUAGE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_common_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("language mixture", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
