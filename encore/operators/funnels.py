"""How many sessions get through each step of a path of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import utc_date_from_timestamp
from encore.operators.events import is_identified
from encore.operators.sessions import has_time, in_session

FUNNELS = {
    "playlist": ["Home", "NextSong", "Add to Playlist"],
    "upgrade": ["Home", "Upgrade", "Submit Upgrade"],
    "cancel": ["Home", "Cancel", "Cancel Confirmed"],
}


def page_funnels(events: DataFrame, funnels: dict[str, list[str]] = FUNNELS) -> DataFrame:
    """(month_start, funnel, step, page, sessions) for each month in which sessions began.

    A session's pages are read once in the order of time, and each step counts
    as reached from the first time on at which its page follows the step before.
    Other pages may lie between.  Only one row is kept for each time and page.
    """
    pages = sorted({page for steps in funnels.values() for page in steps})
    rows = events.filter(is_identified() & in_session() & has_time()).select(
        "userId", "sessionId", "ts", F.when(F.col("page").isin(pages), F.col("page")).alias("page")).distinct()
    session = Window.partitionBy("userId", "sessionId").orderBy("ts")  # rows of the same time count as one moment
    rows = rows.withColumn("started", F.first("ts").over(session))
    reached = {(funnel, step): f"reached_{k}_{step}" for k, funnel in enumerate(funnels) for step in range(len(funnels[funnel]))}
    for step in range(max(map(len, funnels.values()))):
        rows = rows.withColumns({
            name: F.max(F.coalesce(F.col("page") == funnels[funnel][step], F.lit(False))
                        & (F.col(reached[funnel, step - 1]) if step else F.lit(True))).over(session)
            for (funnel, own), name in reached.items() if own == step})
    sessions = rows.groupBy("userId", "sessionId").agg(F.min("started").alias("started"), *[F.max(c).alias(c) for c in reached.values()])
    months = sessions.groupBy(F.trunc(utc_date_from_timestamp("started"), "month").alias("month_start")).agg(
        *[F.count_if(c).alias(c) for c in reached.values()])
    return months.select("month_start", F.inline(F.array(*[
        F.struct(F.lit(funnel).alias("funnel"), F.lit(step + 1).alias("step"), F.lit(funnels[funnel][step]).alias("page"), F.col(c).alias("sessions"))
        for (funnel, step), c in reached.items()])))
