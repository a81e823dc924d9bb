"""Repeating and thinning documents so that a corpus meets target weights.

Documents belong to domains in part: a naive Bayes table of words, learned
from labelled texts, gives each one the probability of each domain.  Projected
gradient steps then fit a rate for every document, never negative, such that
the expected tokens of each domain match their target.  A step needs only the
token total of each domain under the present rates, which one distributed sum
gives.  Everything here is DataFrame operations and built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored, unused

BETWEEN_WORDS = r"[\s\p{Punct}]+"
VOCABULARY = 500
STEPS = 40
CLOSE_ENOUGH = 1e-3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_table(labelled: DataFrame, domains: list[str], per_domain: int = 2000) -> DataFrame:
    """How likely each telling word is in a text of each domain: `word` and an array `fits` of logarithms.

    Takes text and domain.  Learns from about `per_domain` texts of each
    domain, drawn by a hash of their text, and keeps the VOCABULARY words whose
    likelihood differs most.
    """
    labelled = labelled.select("text", "domain").where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    counts = {r.domain: r["count"] for r in labelled.groupBy("domain").count().collect()}
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    wanted = reduce(Column.__or__, [(F.col("domain") == d) & (draw < per_domain / n) for d, n in counts.items()], F.lit(False))
    sample = stored(labelled.where(wanted))
    drawn = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    fits = F.array(*[
        F.log((F.sum((F.col("domain") == d).cast("long")) + 0.5) / (drawn.get(d, 0) + 1.0)) for d in domains])
    table = (sample.select("domain", F.array_distinct(_words(F.col("text"))).alias("words"))
             .select("domain", F.explode("words").alias("word"))
             .groupBy("word").agg(fits.alias("fits"), F.count("*").alias("n")))
    telling = F.sqrt("n") * (F.array_max("fits") - F.array_min("fits"))
    return table.orderBy(telling.desc(), "word").limit(VOCABULARY).select("word", "fits")


def memberships(documents: DataFrame, table: DataFrame, n_domains: int) -> DataFrame:
    """doc_id, n_tokens and an array `belongs` with the probability of each domain.

    The table has at most VOCABULARY words, so that each task can hold it.
    """
    telling = F.array(*[F.lit(r.word) for r in table.select("word").collect()]).cast("array<string>")
    none = documents.sparkSession.range(1).select(F.lit("").alias("word"), F.array(*[F.lit(0.0)] * n_domains).alias("fits"))
    found = (
        documents.select("doc_id", _words(F.col("text")).alias("words"))
        .select("doc_id", F.size("words").alias("n"), F.array_union(F.array(F.lit("")), F.array_intersect("words", telling)).alias("found"))
        .select("doc_id", "n", F.explode_outer("found").alias("word")))  # the empty word stands for the document itself
    fit = found.join(F.broadcast(table.union(none)), "word").groupBy("doc_id").agg(
        F.sum(F.when(F.col("word") == "", F.col("n")).otherwise(0)).alias("n_tokens"),
        F.array(*[F.sum(F.col("fits")[k]) for k in range(n_domains)]).alias("fit"))
    odds = fit.select("doc_id", "n_tokens", F.array(*[F.exp(F.col("fit")[k] - F.array_max("fit")) for k in range(n_domains)]).alias("odds"))
    total = reduce(Column.__add__, [F.col("odds")[k] for k in range(n_domains)])
    return odds.select("doc_id", "n_tokens", F.array(*[F.col("odds")[k] / total for k in range(n_domains)]).alias("belongs"))


def fitted_rates(documents: DataFrame, weights: list[float], total_tokens: float | None = None) -> Column:
    """The rate of each document as an expression over its row of `documents` (n_tokens, belongs)."""
    domains = range(len(weights))

    def totals(rate: Column) -> list[float]:
        row = documents.agg(*[F.sum(F.col("n_tokens") * F.col("belongs")[k] * rate).alias(f"t{k}") for k in domains]).first()
        return [row[k] or 0.0 for k in domains]

    present = totals(F.lit(1.0))
    share = [w / sum(weights) for w in weights]
    whole = total_tokens or max((n / w for n, w in zip(present, share) if w), default=0.0)
    rate, now = F.lit(1.0), present
    for _ in range(STEPS):
        off = [t - whole * w for t, w in zip(now, share)]
        if all(abs(x) <= CLOSE_ENOUGH * max(whole * w, 1.0) or not n for x, w, n in zip(off, share, present)):
            break
        step = reduce(Column.__add__, [F.col("belongs")[k] * (off[k] / present[k] if present[k] else 0.0) for k in domains])
        rate = F.greatest(F.lit(0.0), rate - step)
        now = totals(rate)
    return rate


def mix_sources(documents: DataFrame, labelled: DataFrame, weights: dict[str, float],
                total_tokens: float | None = None) -> DataFrame:
    """How often each document belongs in a corpus whose domains have these weights.

    Takes documents (doc_id, text) and labelled texts (text, domain).  By
    default the corpus is as large as it takes for no domain to lose text;
    scarce ones are repeated.  Returns doc_id; n_tokens, its words; belongs, a
    map from domain to probability; rate; and copies, a whole number that is
    the rate on average, drawn by a hash of the id.  A rate that differs from 1 or
    more by no more than the fit leaves open, CLOSE_ENOUGH, is that number; low
    rates are always drawn, so that a small corpus has some of each domain.

    A null or empty text belongs to all domains alike.  Rows that repeat a
    doc_id are one document, as long as all of them; so are rows without a
    doc_id.  Other columns are ignored.
    """
    domains = sorted(weights)
    words = stored(word_table(labelled, domains))
    documents = stored(memberships(documents.select("doc_id", "text"), words, len(domains)))
    rate = fitted_rates(documents, [weights[d] for d in domains], total_tokens)
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("copies")), 11) / F.lit(2.0 ** 53)
    whole = F.round("rate")
    return documents.withColumn("rate", rate).select(
        "doc_id", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "belongs").alias("belongs"), "rate",
        F.when((whole >= 1) & (F.abs(F.col("rate") - whole) <= CLOSE_ENOUGH), whole)
        .otherwise(F.floor(F.col("rate") + drawn)).cast("int").alias("copies"))


def mixed_documents(documents: DataFrame, mixture: DataFrame) -> DataFrame:
    """The documents, each as often as its `copies` in the mixture says; once if it is not in there."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    of_document, copies, copy = (unused(documents, c) for c in ("of_document", "copies", "copy"))
    other = mixture.where("doc_id is not null and copies <> 1").select(
        F.col("doc_id").alias(of_document), F.col("copies").alias(copies))
    repeated = F.explode(F.array_repeat(F.lit(0), F.coalesce(copies, F.lit(1)))).alias(copy)
    return (documents.join(other, F.col("doc_id") == F.col(of_document), "left")
            .select(*columns, repeated).select(*columns))
