"""Daily and monthly counts per song, listener, state token and metro area.

Every count groups on the partition date strings and the subject's key in
one pass.  Spark aggregates partially before the shuffle, so a hot key (one
listener with a tenth of all rows, a hit title) collapses to one row per map
task before it is shuffled.  Dates are built from the strings after the
aggregation, on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import date_from_parts, month_from_parts
from encore.operators.events import Subject, dated_rows, subject


def daily_counts(events: DataFrame, subj: Subject | str, for_ranking: bool = False) -> DataFrame:
    """(event_date, *keys, count): rows per day and key, exact copies included.

    With `for_ranking`, keys that rankings skip (a NULL song or city) are
    left out before counting.
    """
    s = subject(subj) if isinstance(subj, str) else subj
    keys = s.key_names
    counted = dated_rows(events, s, for_ranking).groupBy("year", "month", "day", *keys).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(date_from_parts().alias("event_date"), *keys, "count").filter(
        F.col("event_date").isNotNull()
    )


def monthly_counts(events: DataFrame, subj: Subject | str, for_ranking: bool = False) -> DataFrame:
    """(month_start, *keys, count): rows per calendar month and key."""
    s = subject(subj) if isinstance(subj, str) else subj
    keys = s.key_names
    counted = dated_rows(events, s, for_ranking).groupBy("year", "month", *keys).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(month_from_parts().alias("month_start"), *keys, "count").filter(
        F.col("month_start").isNotNull()
    )


def monthly_totals(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Roll daily counts up to calendar months: (month_start, *keys, count)."""
    return daily.groupBy(F.trunc("event_date", "month").alias("month_start"), *keys).agg(
        F.sum("count").cast("bigint").alias("count")
    )


def daily_song_plays(events: DataFrame) -> DataFrame:
    """Plays per day and title; NULL and empty titles are titles of their own."""
    return daily_counts(events, "songs")


def daily_user_visits(events: DataFrame) -> DataFrame:
    """Events on any page per day and identified listener."""
    return daily_counts(events, "users")


def daily_city_visits(events: DataFrame) -> DataFrame:
    """Events per day and state token, with one group for events without one."""
    return daily_counts(events, "cities")


def daily_metro_visits(events: DataFrame) -> DataFrame:
    """Events per day, metro area and state token; events without ', ' are skipped."""
    return daily_counts(events, "metros")


def monthly_song_plays(events: DataFrame) -> DataFrame:
    return monthly_counts(events, "songs")


def monthly_user_visits(events: DataFrame) -> DataFrame:
    return monthly_counts(events, "users")


def monthly_city_visits(events: DataFrame) -> DataFrame:
    return monthly_counts(events, "cities")


def monthly_metro_visits(events: DataFrame) -> DataFrame:
    return monthly_counts(events, "metros")
