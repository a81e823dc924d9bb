"""When each listener was on the free and on the paid level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.events import is_identified
from encore.operators.sessions import NO_TIME_MILLIS


def _joined_runs(rows: DataFrame, part: list[str], time: str) -> DataFrame:
    """Merge neighbouring rows of the same level within `part`, in order of time: (*part, level, valid_from, events)."""
    order = Window.partitionBy(*part).orderBy(time, "level")
    changed = F.coalesce((F.col("level") != F.lag("level").over(order)).cast("int"), F.lit(1))
    return (rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
            .groupBy(*part, "level", "run").agg(F.min(time).alias("valid_from"), F.sum("events").alias("events")).drop("run"))


def listener_level_history(events: DataFrame) -> DataFrame:
    """(userId, level, valid_from, valid_to, events): one row per unbroken period on a level.

    valid_to is when the listener's next period begins, NULL for the present
    one.  Events without a time, a level or a listener are left out.

    Levels seldom change, so events are first merged within each listener's
    days.  What is left of a listener, however active, is a few rows a day.
    """
    known = is_identified() & (F.col("level") != "") & (F.unix_millis("ts") != NO_TIME_MILLIS)
    counted = events.filter(known).groupBy("userId", "level", "ts").agg(F.count(F.lit(1)).alias("events"))
    by_day = _joined_runs(counted.withColumn("date", F.to_date("ts")), ["userId", "date"], "ts")
    periods = _joined_runs(by_day.drop("date"), ["userId"], "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy("userId").orderBy("valid_from", "level"))
    return periods.select("userId", "level", "valid_from", following.alias("valid_to"), "events")
