"""Approximate reach: distinct identified listeners per key and period.

Each group's listeners go into a HyperLogLog sketch (Apache DataSketches,
`hll_sketch_agg`).  Sketches are built per map task and merged after the
shuffle, so a hit song or a big state never sends its listener ids through
one task.  A sketch keeps exact coupons while a group is small, so small
groups, the vast majority, are counted exactly; once a group outgrows that,
the estimate has a relative standard error of about 1.6% at lgConfigK 12.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import city_of, date_from_parts, dated, month_from_parts
from encore.operators.events import is_identified, is_play

# log2 of the number of HLL buckets: 4096 buckets, about 1.6% standard error.
LG_CONFIG_K = 12


def estimate_distinct(col: str, lg_config_k: int = LG_CONFIG_K):
    """Estimated number of distinct values, at least 1 for a non-empty group."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))
    return F.greatest(est, F.lit(1)).cast("bigint")


def daily_song_listeners_approx(events: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """(event_date, song, listeners): estimated distinct listeners per day and song."""
    rows = events.filter(dated() & is_play() & F.col("song").isNotNull() & is_identified())
    agg = rows.groupBy("year", "month", "day", "song").agg(
        estimate_distinct("userId", lg_config_k).alias("listeners")
    )
    return agg.select(date_from_parts().alias("event_date"), "song", "listeners").filter(
        F.col("event_date").isNotNull()
    )


def monthly_city_listeners_approx(events: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """(month_start, city, listeners): estimated distinct listeners per month and state token."""
    # The city comes out of a one-row generator so the NULL-city filter is
    # not pushed back below it, which would split the location twice.
    rows = events.filter(dated() & is_identified()).select(
        "year", "month", "userId", F.inline(F.array(F.struct(city_of("location").alias("city"))))
    ).filter(F.col("city").isNotNull())
    agg = rows.groupBy("year", "month", "city").agg(
        estimate_distinct("userId", lg_config_k).alias("listeners")
    )
    return agg.select(month_from_parts().alias("month_start"), "city", "listeners").filter(
        F.col("month_start").isNotNull()
    )
