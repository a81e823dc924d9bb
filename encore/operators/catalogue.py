"""Plays joined to the song catalogue.

Plays are matched to catalogue records by exact title and artist name.  Both
sides are aggregated to one row per (title, artist) before the join, so the
join key is unique on each side and a hit title cannot skew it.  The
catalogue grows with the data, so no broadcast is forced: adaptive execution
switches to a broadcast join at run time when the aggregated catalogue is
measured small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.events import is_identified, is_play


def catalogue_entries(songs: DataFrame) -> DataFrame:
    """One row per song_id; repeated records of one song are identical."""
    return songs.dropDuplicates(["song_id"])


def catalogue_by_title_artist(songs: DataFrame) -> DataFrame:
    """(title, artist_name, matches, song_id, duration, year) per distinct pair.

    song_id, duration and year are filled only when exactly one song matches.
    """
    grouped = songs.filter(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).groupBy(
        "title", "artist_name"
    ).agg(
        F.count_distinct("song_id").alias("matches"),
        F.min("song_id").alias("_song_id"),
        F.min_by("duration", "song_id").alias("_duration"),
        F.min_by("year", "song_id").alias("_year"),
    )
    one = F.col("matches") == 1
    return grouped.select(
        "title", "artist_name", F.col("matches").cast("bigint").alias("matches"),
        F.when(one, F.col("_song_id")).alias("song_id"),
        F.when(one, F.col("_duration")).alias("duration"),
        F.when(one, F.col("_year")).alias("year"),
    )


def play_totals(events: DataFrame) -> DataFrame:
    """(song, artist, plays, listeners) over all song plays, all dates."""
    listener = F.when(is_identified(), F.col("userId"))
    return events.filter(is_play()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(listener).alias("listeners")
    )


def song_play_statistics(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and listeners per title and artist, with catalogue facts when unambiguous."""
    plays = play_totals(events)
    cat = catalogue_by_title_artist(songs)
    joined = plays.join(
        cat, (plays["song"] == cat["title"]) & (plays["artist"] == cat["artist_name"]), "left"
    )
    return joined.select(
        "song", "artist", F.col("plays").cast("bigint").alias("plays"),
        F.col("listeners").cast("bigint").alias("listeners"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        "song_id", "duration", "year",
    )


def unmatched_song_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Played (title, artist) pairs with no catalogue record, with their plays."""
    plays = events.filter(is_play()).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    pairs = songs.select("title", "artist_name").distinct()
    unmatched = plays.join(
        pairs, (plays["song"] == pairs["title"]) & (plays["artist"] == pairs["artist_name"]), "left_anti"
    )
    return unmatched.select("song", "artist", F.col("plays").cast("bigint").alias("plays"))
