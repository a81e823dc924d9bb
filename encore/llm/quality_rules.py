"""Cleaning documents line by line, and rejecting those that lose too much.

Each line is judged on its own: lines of symbols in place of punctuation,
lines in capitals, menus and boilerplate are removed.  A document that loses
too much of its text that way is rejected, and so is one that is too short or
repeats itself.  Everything here is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import unused

BLANK = r"[ \t-\r]"
SYMBOL = "[#*$%&|<>]"
THREE_CAPITALS = r"^(?:[^\p{Lu}]*+\p{Lu}[^ \t-\r]*+[ \t-\r]){3}"  # each with a blank behind it; never steps back
RUN = 5
FEWEST_SYMBOLS = 3

# Symbols where they belong: before headings and list items, in prices and percentages, and for "and".
IN_PLACE = r"^[ \t]*(?:#+|[*>]+)(?=[ \t])|\$(?=[0-9])|(?<=[0-9])%|(?<=[\p{L} ])&(?=[\p{L} ])"

# A line of words that all begin with a capital, without a stop, two of which are usual entries of menus.
ENTRY = "(?:About|Account|Basket|Blog|Careers|Cart|Contact|FAQ|Help|Home|Login|Logout|Menu|News|Products|Register|Search|Services|Shop|Sitemap|Support)"
CAPITALISED = r"^(?:[ \t]*+\p{Lu}[\p{L}'-]*+){3,12}[ \t\r]*$"
TWO_ENTRIES = rf"\b{ENTRY}\b.*\b{ENTRY}\b"

# Phrases that mark a line as part of a site and not of a text.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here to", "cookie policy", "enable javascript",
    "privacy policy", "sign up for our newsletter", "skip to content", "terms of service", "terms of use",
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of five that the text has twice or more."""

    def covered(places: Column) -> Column:
        """Words in runs that begin at these places: five each, less where the next one begins sooner."""
        reach = F.transform(places, lambda p, k: F.least(F.lit(RUN), F.coalesce(F.get(places, k + 1) - p, F.lit(RUN))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(runs: Column) -> Column:
        """Where runs begin that have an equal neighbour when sorted."""
        equal = lambda run, k: (run.h == F.get(runs, k + 1).h) | (F.when(k > 0, F.get(runs, k - 1).h) == run.h)
        return F.sort_array(F.transform(F.filter(runs, lambda run, k: F.coalesce(equal(run, k), F.lit(False))), lambda run: run.at))

    def of_runs(hashes: Column) -> Column:
        sorted_runs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(sorted_runs, lambda runs: bound(repeats(runs), covered)))

    def of_words(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - RUN)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)]))
        return F.when(F.size(words) <= RUN, F.lit(0)).otherwise(bound(hashes, of_runs))

    return bound(words, of_words)


def line_fails(line: Column) -> Column:
    """Whether a line with a word is symbols, capitals, a menu or boilerplate."""
    misplaced = F.regexp_replace(line, IN_PLACE, "")
    n_symbols = F.when(line.rlike(SYMBOL), F.length(misplaced) - F.length(F.regexp_replace(misplaced, SYMBOL, ""))).otherwise(0)
    phrases = "|".join(BOILERPLATE)
    said = F.length(F.regexp_replace(F.lower(line), phrases, ""))
    return (
        ((n_symbols >= FEWEST_SYMBOLS) & (n_symbols * 25 > F.length(line)))  # symbols as punctuation, or bars between the entries of a menu
        | (line.rlike(CAPITALISED) & line.rlike(TWO_ENTRIES))
        | (~line.rlike(r"\p{Ll}") & line.rlike(THREE_CAPITALS))
        | (F.lower(line).rlike(phrases) & (3 * said <= 2 * F.length(line)))  # a third of the line or more is such a phrase
    )


def judgement(most_lost: float) -> Column:
    """Counts, the verdict and the cleaned text of a document, as a struct."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"{BLANK}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^ \t-\r]"))

    def of_lines(lines: Column) -> Column:
        return F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.filter(lines, line_fails).alias("failing"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"))

    def verdict(c: Column, of: Column) -> Column:
        failed = (c.n_words < 10) | (100 * c.n_repeat_words > 20 * c.n_words)
        lost = F.length(F.array_join(of.failing, ""))
        cleaned = F.when(F.size(of.failing) == 0, F.col("text")).otherwise(
            F.array_join(F.filter(F.split(text, "\n"), lambda line: ~(line.rlike(r"[^ \t-\r]") & line_fails(line))), "\n"))
        return F.struct(
            c.n_words.alias("n_words"), c.word_chars.alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOL, ""))).cast("long").alias("n_symbols"),
            of.n_dup_lines.cast("long").alias("n_dup_lines"), c.n_repeat_words.alias("n_repeat_words"),
            failed.alias("base_failed"), (~failed & (lost <= most_lost * F.length(text))).alias("kept"),
            cleaned.alias("cleaned"))

    return bound(bound(words, counts), lambda c: bound(bound(lines, of_lines), lambda of: verdict(c, of)))


def quality_rules(documents: DataFrame, most_lost: float = 0.3) -> DataFrame:
    """What the rules find in each document, and whether they keep it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under ten words, or a fifth of them repeated),
    kept, and cleaned: the text without its failing lines.  One row for each
    row given; a null text has no words and fails.  Other columns are ignored.
    """
    return documents.select("doc_id", judgement(most_lost).alias("rules")).select("doc_id", "rules.*")


def keep_good_documents(documents: DataFrame, most_lost: float = 0.3) -> DataFrame:
    """The documents that the rules keep, with failing lines removed from `text`.

    The judgement comes out of a generator, which the filter on it can't be
    pushed below: each text is judged once, not again for the filter.
    """
    rules = unused(documents, "rules")
    return documents.select("*", F.explode_outer(F.array(judgement(most_lost))).alias(rules)).where(F.col(rules)["kept"]).select(*[
        F.col(rules)["cleaned"].alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns])
