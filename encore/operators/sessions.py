"""Listening sessions: when they began and ended, and what was played."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.events import is_identified, is_play

# The stored time of events that came without one: -1 ms.
NO_TIME_MILLIS = -1


def is_missing_time() -> Column:
    """The event came without a time, and was stored with the publisher's default."""
    return F.coalesce(F.unix_millis("ts") == NO_TIME_MILLIS, F.lit(False))


def has_time() -> Column:
    return F.col("ts").isNotNull() & ~is_missing_time()


def in_session() -> Column:
    """The event belongs to a session: its number is neither NULL nor the publisher's default."""
    return F.col("sessionId").isNotNull() & (F.col("sessionId") != -1)


def listener_sessions(events: DataFrame) -> DataFrame:
    """One row per listener and session number, with its span, events, plays, songs and seconds played.

    Counting first by song and then by session gives the number of different
    songs without bringing a session's rows together.
    """
    time = F.when(F.unix_millis("ts") != NO_TIME_MILLIS, F.col("ts"))
    per_song = (
        events.filter(is_identified() & F.col("sessionId").isNotNull() & (F.col("sessionId") != -1))
        .withColumn("play", F.coalesce(is_play(), F.lit(False)))
        .groupBy("userId", "sessionId", "play", F.when(F.col("play"), F.col("song")).alias("song"),
                 F.when(F.col("play"), F.col("artist")).alias("artist"))
        .agg(F.min(time).alias("started"), F.max(time).alias("ended"), F.count(F.lit(1)).alias("events"),
             F.sum(F.when(F.col("play") & (F.col("length") >= 0), F.col("length"))).alias("seconds"))
    )
    return per_song.groupBy("userId", "sessionId").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"),
        F.sum(F.when(F.col("play"), F.col("events")).otherwise(0)).alias("plays"),
        F.sum(F.col("play").cast("long")).alias("songs"), F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds_played"))
