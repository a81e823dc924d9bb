"""Days on which a song was played far more than is usual for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import date_from_parts
from encore.operators.events import is_play
from encore.operators.sessions import is_missing_time

WEEKS = 4


def play_anomalies(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """(event_date, song, plays, usual, score) for each song and day with a score of at least `threshold`.

    `usual` is the median of the same weekday's plays over four weeks before and
    after, days without plays counting 0, so that neither a weekly peak nor the
    day itself can move it.  The score is the excess in units of its likely spread.
    """
    daily = (
        events.filter(is_play() & F.col("song").isNotNull() & ~is_missing_time()).filter(date_from_parts().isNotNull())
        .groupBy("year", "month", "day", "song").agg(F.count(F.lit(1)).alias("plays"))
        .select(date_from_parts().alias("event_date"), "song", "plays").withColumn("number", F.unix_date("event_date")))
    around = Window.partitionBy("song", F.pmod("number", F.lit(7))).orderBy("number").rangeBetween(-7 * WEEKS, 7 * WEEKS)
    # Of nine days the fifth largest is the median; days that are missing from the list had no plays.
    nine = F.sort_array(F.collect_list("plays").over(around), asc=False)
    return (
        daily.withColumn("usual", F.coalesce(F.get(nine, WEEKS), F.lit(0)))
        .withColumn("score", (F.col("plays") - F.col("usual")) / F.sqrt(F.col("usual") + 1)).filter(F.col("score") >= threshold)
        .select("event_date", "song", "plays", "usual", "score"))
