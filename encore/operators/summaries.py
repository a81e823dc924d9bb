"""Small mergeable summaries of listeners and sessions, kept so that later questions need no old events.

Theta sketches of the listeners of each month tell how many two months have in
common.  Quantile sketches (KLL) of the session lengths of each day are merged
into months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import date_from_parts, month_from_parts, utc_date_from_timestamp
from encore.operators.events import is_identified
from encore.operators.sessions import has_time, in_session

LISTENERS_LOG2 = 15  # up to 32,768 listeners a month are counted exactly; beyond that the error is about 0.6 % of both months' listeners
LENGTHS_K = 2000  # ranks are within about 0.15 %
PERCENTILES = (50, 75, 90, 95, 99)

MONTH_SCHEMA = "listeners binary, month_start date"
DAY_SCHEMA = "sessions bigint, lengths binary, started_on date"


def _replace(summaries: DataFrame, path: str, by: str) -> None:
    """Write summaries; only the periods at hand are replaced."""
    (summaries.repartition(by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))


def summarise_listeners(events: DataFrame, path: str) -> None:
    """Store a sketch of the identified listeners of each month in `events`; other months stay as they are."""
    dated = events.filter(is_identified() & date_from_parts().isNotNull())
    months = dated.groupBy(month_from_parts().alias("month_start")).agg(F.theta_sketch_agg("userId", LISTENERS_LOG2).alias("listeners"))
    _replace(months, path, "month_start")


def retention(spark: SparkSession, path: str) -> DataFrame:
    """(month_start, later_month, listeners): about how many listeners of a month are active in each later one, from the sketches."""
    months = spark.read.schema(MONTH_SCHEMA).parquet(path)
    last = F.lit(months.agg(F.max("month_start")).first()[0]).cast("date")
    pairs = months.select(
        "month_start", F.explode(F.sequence("month_start", last, F.expr("interval 1 month"))).alias("later_month"), F.col("listeners").alias("before"))
    later = months.select(F.col("month_start").alias("later_month"), "listeners")
    return pairs.join(later, "later_month").select(
        "month_start", "later_month", F.theta_sketch_estimate(F.theta_intersection("before", "listeners")).alias("listeners"))


def summarise_session_lengths(events: DataFrame, path: str) -> None:
    """Store the number of sessions that began each day, and a sketch of their lengths in seconds.

    `events` must hold whole sessions; days that they don't begin on stay as they are.
    """
    sessions = events.filter(is_identified() & in_session() & has_time()).groupBy("userId", "sessionId").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"))
    seconds = (F.unix_micros("ended") - F.unix_micros("started")) / 1e6
    days = sessions.groupBy(utc_date_from_timestamp("started").alias("started_on")).agg(
        F.count(F.lit(1)).alias("sessions"), F.kll_sketch_agg_double(seconds, LENGTHS_K).alias("lengths"))
    _replace(days, path, "started_on")


def session_length_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """(month_start, percentile, sessions, seconds), merged from the days' summaries."""
    months = spark.read.schema(DAY_SCHEMA).parquet(path).groupBy(F.trunc("started_on", "month").alias("month_start")).agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_double("lengths").alias("lengths"))
    ranks = F.array(*[F.lit(p / 100) for p in PERCENTILES])
    found = F.arrays_zip(F.array(*map(F.lit, PERCENTILES)).alias("percentile"), F.kll_sketch_get_quantile_double("lengths", ranks).alias("seconds"))
    return months.select("month_start", "sessions", F.inline(found)).select("month_start", "percentile", "sessions", "seconds")
