"""How often listeners move on before a song has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import utc_date_from_timestamp
from encore.operators.events import is_identified, is_play
from encore.operators.sessions import has_time


def song_skips(events: DataFrame) -> DataFrame:
    """(song, artist, plays, skips): plays of each song, and those that the listener left for another.

    A play is skipped if the same listener starts another one later, but before
    the song has run its length.  Plays at the same time don't skip each other,
    a play without a length is never skipped, and copies of a play count once.

    Each day of a listener is searched on its own, so one with very many plays
    is spread over as many tasks as days.  A day's last plays look to the first
    of the next day with plays, from a table with one row for each listener and day.
    """
    plays = (events.filter(is_play() & is_identified() & has_time())
             .select("userId", "song", "artist", "length", F.unix_micros("ts").alias("start"), utc_date_from_timestamp("ts").alias("date"))
             .distinct())
    days = plays.groupBy("userId", "date").agg(F.min("start").alias("first"))
    days = days.select("userId", "date", F.lead("first").over(Window.partitionBy("userId").orderBy("date")).alias("next_day"))
    later = Window.partitionBy("userId", "date").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1)
    until = (F.coalesce("following", "next_day") - F.col("start")) / 1e6
    return (
        plays.withColumn("following", F.min("start").over(later)).join(days, ["userId", "date"])
        .groupBy("song", "artist").agg(F.count("*").alias("plays"), F.count_if(until < F.col("length")).alias("skips")))
