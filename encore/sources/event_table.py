"""The stored event table: typed events partitioned by UTC year, month and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import date_from_parts
from encore.schema import STORED_EVENT_SCHEMA


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the event table with its declared schema.

    The schema is given rather than inferred, so the partition columns stay
    zero-padded strings ('01') instead of being inferred as integers.
    """
    return spark.read.schema(STORED_EVENT_SCHEMA).parquet(path)


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def period_filter(first: str | dt.date, last: str | dt.date):
    """Predicate on the partition columns for the days first..last, inclusive.

    Every term references partition columns only, so on the partitioned
    table Spark prunes directories before listing their files; the year
    bounds are also pushed to Parquet statistics.
    """
    a, b = _as_date(first), _as_date(last)
    day_text = F.concat(F.col("year"), F.lit("-"), F.col("month"), F.lit("-"), F.col("day"))
    return (
        F.col("year").between(F.lit(f"{a.year:04d}"), F.lit(f"{b.year:04d}"))
        & day_text.between(F.lit(a.isoformat()), F.lit(b.isoformat()))
        & date_from_parts().isNotNull()
    )


def read_period(spark: SparkSession, path: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Rows of the event table dated first..last, inclusive, touching only those days."""
    return read_event_table(spark, path).filter(period_filter(first, last))
