"""Taking the personal data of listeners out of their events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.wire import NUMBER_DEFAULT, TEXT_DEFAULT
from encore.operators.events import is_identified

CANCEL_PAGE = "Cancel Confirmed"
# What an event tells about the listener, and what it holds where nobody is logged in.
PERSONAL = {c: TEXT_DEFAULT for c in ("firstName", "lastName", "gender", "location", "userAgent", "userId")} | {
    "registration": NUMBER_DEFAULT}


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """(userId) of every listener who has cancelled their account at some time."""
    return events.filter(is_identified() & (F.col("page") == CANCEL_PAGE)).select("userId").distinct()


def without_personal_data(events: DataFrame, listeners: DataFrame) -> DataFrame:
    """All events; those of the given listeners (userId) look as if nobody had been logged in."""
    chosen = listeners.select(F.col("userId").alias("chosen")).distinct()
    found = events.join(chosen, F.col("userId") == F.col("chosen"), "left")
    return found.select(*[
        F.when(F.col("chosen").isNotNull(), F.lit(PERSONAL[c])).otherwise(F.col(c)).alias(c) if c in PERSONAL else F.col(c)
        for c in events.columns])
