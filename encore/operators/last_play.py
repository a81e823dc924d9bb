"""What each listener had played last before another page request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import utc_date_from_timestamp
from encore.operators.events import PLAY_PAGE, is_identified, is_play
from encore.operators.sessions import has_time


def _first_by_name() -> Column:
    """Of plays at the same time, the one with the smallest song and artist; NULL comes last."""
    one = F.struct(F.col("song").isNull(), "song", F.col("artist").isNull(), "artist")
    return F.min(F.when(is_play(), one))


def last_play_before_page(events: DataFrame) -> DataFrame:
    """(userId, sessionId, ts, page, song, artist, played_at) for each page request that is no play.

    Each day of a listener is searched on its own, so a listener with very many
    events is spread over as many tasks as days.  The last play of earlier days
    is put in front of each day, from a table with one row for each listener and
    day.
    """
    known = events.filter(is_identified() & has_time()).withColumn("date", utc_date_from_timestamp("ts"))
    moments = known.groupBy("userId", "date", "ts").agg(_first_by_name().alias("one"))
    play = F.when(F.col("one").isNotNull(), F.struct(F.col("ts").alias("played_at"), F.col("one.song"), F.col("one.artist")))
    plays = moments.select("userId", "date", "ts", play.alias("play"))

    earlier = Window.partitionBy("userId").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    brought = (
        plays.groupBy("userId", "date").agg(F.max("play").alias("play"))
        .select("userId", "date", F.last("play", ignorenulls=True).over(earlier).alias("play")))
    requests = known.filter(F.col("page") != PLAY_PAGE).select("userId", "date", "ts", F.struct("sessionId", "page").alias("request"))
    before = brought.select("userId", "date", "play.played_at", "play").union(plays).filter("play IS NOT NULL")

    so_far = Window.partitionBy("userId", "date").orderBy("ts", F.col("request").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        before.withColumnRenamed("played_at", "ts").unionByName(requests, allowMissingColumns=True)
        .withColumn("play", F.last("play", ignorenulls=True).over(so_far)).filter("request IS NOT NULL")
        .select("userId", "request.sessionId", "ts", "request.page", "play.song", "play.artist", "play.played_at"))
