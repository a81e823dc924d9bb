"""Tables for ad-hoc analysis: plays, with the listeners, songs, artists and times they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.catalogue import catalogue_entries
from encore.operators.events import is_identified, is_play
from encore.schema import STORED_EVENT_SCHEMA

PLAY_COLUMNS = ["ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length", "song_id", "artist_id"]

PLAY_SCHEMA = T.StructType([
    *[f for name in PLAY_COLUMNS for f in STORED_EVENT_SCHEMA.fields if f.name == name],
    *[T.StructField(name, T.StringType()) for name in ("song_id", "artist_id", "year", "month")]])


def plays_with_catalogue(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play, with song_id and artist_id where its title and artist name one song of the catalogue."""
    named = songs.groupBy("title", "artist_name").agg(
        F.count_distinct("song_id").alias("n"), F.min("song_id").alias("song_id"), F.min("artist_id").alias("artist_id")
    ).filter("n = 1")
    plays = events.filter(is_play())
    match = (plays["song"] == named["title"]) & (plays["artist"] == named["artist_name"])
    return plays.join(named, match, "left").select(*PLAY_COLUMNS, plays["year"], plays["month"])


def listeners(events: DataFrame) -> DataFrame:
    """One row per identified listener, as their latest events describe them."""
    latest = lambda *columns: F.max(F.struct("ts", *columns))
    return events.filter(is_identified()).groupBy("userId").agg(
        latest("firstName", "lastName", "gender").alias("person"),
        F.max(F.when(F.col("level") != "", F.struct("ts", "level"))).alias("last"),
    ).select("userId", "person.firstName", "person.lastName", "person.gender", "last.level")


def artists(songs: DataFrame) -> DataFrame:
    """One row per artist_id; of several descriptions, one with a location if there is any."""
    described = F.struct("artist_location", "artist_name", "artist_latitude", "artist_longitude")
    return songs.groupBy("artist_id").agg(F.max(described).alias("artist")).select("artist_id", "artist.*")


def play_times(plays: DataFrame) -> DataFrame:
    """One row per distinct play time, with its calendar parts in UTC."""
    utc = F.to_utc_timestamp("ts", F.current_timezone())
    parts = {"hour": F.hour, "day": F.dayofmonth, "week": F.weekofyear, "month": F.month, "year": F.year, "weekday": F.weekday}
    return plays.filter("ts IS NOT NULL").select("ts").distinct().select("ts", *[f(utc).alias(k) for k, f in parts.items()])


def write_warehouse(events: DataFrame, songs: DataFrame, path: str) -> None:
    """Write the five tables under a new folder; plays are partitioned by year and month."""
    plays_with_catalogue(events, songs).write.partitionBy("year", "month").parquet(f"{path}/plays")
    listeners(events).write.parquet(f"{path}/listeners")
    catalogue_entries(songs).select("song_id", "title", "artist_id", "duration", "year").write.parquet(f"{path}/songs")
    artists(songs).write.parquet(f"{path}/artists")
    play_times(read_plays(events.sparkSession, path)).write.parquet(f"{path}/times")


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLAY_SCHEMA).parquet(f"{path}/plays").select(*PLAY_COLUMNS)
