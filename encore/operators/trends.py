"""Monthly leaders and their day-by-day trends.

Leaders are chosen on whole-month totals, never from daily top lists.  The
trend gives each leader one row per calendar day of its month, 0 on idle
days, so a leader's daily counts sum to its monthly total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.counts import daily_counts, monthly_counts
from encore.operators.events import subject
from encore.operators.ranking import top_n_within


def monthly_top(events: DataFrame, subj: str, n: int) -> DataFrame:
    """(month_start, *keys, count, rank) for ranks 1..n of each month."""
    s = subject(subj)
    monthly = monthly_counts(events, s, for_ranking=True)
    return top_n_within(monthly, ["month_start"], s.key_names, n).select(
        "month_start", *s.key_names, "count", "rank"
    )


def leader_trend(daily: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """(event_date, *keys, rank, count) for each month's top-n keys, every day.

    `daily` holds (event_date, *keys, count).  Each key carries its daily
    counts, at most 31, beside its monthly total.  So the leaders need no
    second look at the events: their days are spread out after ranking.
    """
    monthly = daily.groupBy(F.trunc("event_date", "month").alias("month_start"), *keys).agg(
        F.sum("count").alias("count"),
        F.map_from_entries(F.collect_list(F.struct("event_date", "count"))).alias("days"),
    )
    leaders = top_n_within(monthly, ["month_start"], keys, n)
    every_day = F.explode(F.sequence("month_start", F.last_day("month_start"))).alias("event_date")
    return leaders.select(every_day, *keys, "rank", "days").select(
        "event_date", *keys, "rank",
        F.coalesce(F.try_element_at("days", F.col("event_date")), F.lit(0)).cast("bigint").alias("count"),
    )


def top_trend(events: DataFrame, subj: str, n: int = 5) -> DataFrame:
    """Day-by-day counts of each month's n leaders of a subject."""
    s = subject(subj)
    daily = daily_counts(events, s, for_ranking=True)
    return leader_trend(daily, s.key_names, n)
