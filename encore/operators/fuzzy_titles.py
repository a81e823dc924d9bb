"""Catalogue titles that misspelt song titles probably stand for.

Comparing every played title with every catalogue title would grow with the
product of both.  Instead each catalogue title is cut into three parts.  Two
edits leave at least one part untouched, and move it by two places at most, so
a title within two edits shares a part at nearly the same place.  Titles that
share one are joined on it, and only they are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.events import is_play

MOST_EDITS = 2
PARTS = MOST_EDITS + 1


def _bound(length: Column, part: int) -> Column:
    """Where a part of a text of this length begins (and the one before it ends)."""
    return F.floor(length * part / PARTS).cast("int")


def _part_key(text: Column, length: Column, part: int, moved: Column | int = 0) -> Column:
    """A hash of the part, of its number and of the catalogue title's length; NULL if the moved part leaves the text."""
    begin, size = _bound(length, part) + moved, _bound(length, part + 1) - _bound(length, part)
    fits = (length >= 0) & (begin >= 0) & (begin + size <= F.length(text))
    return F.when(fits, F.xxhash64(length, F.lit(part), F.substring(text, begin + 1, size)))


def fuzzy_titles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(song, title, distance, plays): for each played title without a record, the nearest catalogue titles within two edits.

    Case doesn't matter; an edit inserts, drops or replaces one character.  All
    titles at the smallest distance are given.
    """
    titles = songs.filter("title IS NOT NULL").select("title").distinct()
    played = (
        events.filter(is_play() & (F.col("song") != "")).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))
        .join(titles, F.col("song") == F.col("title"), "left_anti").withColumn("heard", F.lower("song")))
    filed = titles.withColumn("filed", F.lower("title"))

    length = F.length("filed")
    filed = filed.withColumn("part", F.explode(F.array(*[_part_key(F.col("filed"), length, k) for k in range(PARTS)])))
    near = range(-MOST_EDITS, MOST_EDITS + 1)
    keys = F.array(*[_part_key(F.col("heard"), F.length("heard") + longer, k, moved) for longer in near for k in range(PARTS) for moved in near])
    candidates = played.withColumn("part", F.explode(F.array_distinct(F.array_compact(keys)))).join(filed, "part")
    close = (
        candidates.withColumn("distance", F.levenshtein("heard", "filed", MOST_EDITS)).filter("distance >= 0")
        .select("song", "title", "distance", "plays").distinct())
    least = F.min("distance").over(Window.partitionBy("song"))
    return close.withColumn("least", least).filter("distance = least").select("song", "title", "distance", "plays")
