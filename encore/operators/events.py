"""Row filters and derived columns over the stored event table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import (
    LOCATION_SEPARATOR,
    city_of,
    dated,
    has_metro,
    millis_to_timestamp,
    seconds_to_timestamp,
)

# The page of a song play; compared exactly, so 'nextsong' or 'NextSong ' is not a play.
PLAY_PAGE = "NextSong"


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def is_identified() -> Column:
    """The listener has a user id: neither NULL nor empty text."""
    return F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))


def song_plays(events: DataFrame) -> DataFrame:
    """Song plays only: rows whose page is exactly NextSong, unchanged."""
    return events.filter(is_play())


def identified_events(events: DataFrame) -> DataFrame:
    """Rows of identified listeners, unchanged; auth is not consulted."""
    return events.filter(is_identified())


def with_city(events: DataFrame) -> DataFrame:
    """Add `city`, the state token after the first ', ' of the location."""
    return events.withColumn("city", city_of("location"))


def with_event_time(raw: DataFrame, column: str = "ts", unit: str = "ms", name: str = "time") -> DataFrame:
    """Replace a numeric event time with a timestamp column.

    `unit` is 'ms' (epoch milliseconds, the default) or 's' (epoch seconds).
    Values outside years 1 to 9999 become NULL rather than failing the job.
    """
    if unit == "ms":
        ts = millis_to_timestamp(column)
    elif unit == "s":
        ts = seconds_to_timestamp(column)
    else:
        raise ValueError(f"unit must be 'ms' or 's', not {unit!r}")
    return raw.withColumn(name, ts).drop(column) if name != column else raw.withColumn(name, ts)


@dataclass(frozen=True)
class Subject:
    """What a report counts: which rows, keyed by which columns.

    `keys` maps output key names to expressions.  `key_filter` drops rows
    whose key is unusable for rankings (a NULL song, a NULL city); it is
    written over the output key names.  Keys of location subjects are pieces
    of the location split at ', ', read from a `_loc` column holding that
    split, so each row's location is split once.
    """

    name: str
    row_filter: Column | None
    keys: dict[str, Column] = field(default_factory=dict)
    key_filter: Column | None = None
    uses_location: bool = False

    @property
    def key_names(self) -> list[str]:
        return list(self.keys)


LOCATION_PIECES = "_loc"


def subject(name: str) -> Subject:
    """The four things the reports count: songs, users, cities and metros."""
    pieces = F.col(LOCATION_PIECES)
    if name == "songs":
        return Subject("songs", is_play(), {"song": F.col("song")}, F.col("song").isNotNull())
    if name == "users":
        return Subject("users", is_identified(), {"userId": F.col("userId")})
    if name == "cities":
        return Subject("cities", None, {"city": F.get(pieces, 1)}, F.col("city").isNotNull(), uses_location=True)
    if name == "metros":
        return Subject(
            "metros", has_metro("location"), {"metro": F.get(pieces, 0), "state": F.get(pieces, 1)},
            uses_location=True,
        )
    raise ValueError(f"unknown subject {name!r}")


def dated_rows(events: DataFrame, subj: Subject, for_ranking: bool = False) -> DataFrame:
    """The subject's dated rows, projected to the date strings and its keys.

    Only the columns a count needs are selected, so the scan reads them alone,
    and the NULL-date filter becomes a partition filter on the stored table.
    A filter on a plain key column (a NULL song) runs before the projection
    and reaches the Parquet reader.  A filter on a derived key (a NULL city)
    runs on keys emitted by a one-row generator: a filter there is not pushed
    back below the projection, so the location is not split a second time to
    evaluate it.
    """
    cond = dated()
    if subj.row_filter is not None:
        cond = cond & subj.row_filter
    keyed = [c.alias(k) for k, c in subj.keys.items()]
    if not subj.uses_location:
        if for_ranking and subj.key_filter is not None:
            cond = cond & subj.key_filter
        return events.filter(cond).select("year", "month", "day", *keyed)
    split = events.filter(cond).select(
        "year", "month", "day", F.split(F.col("location"), LOCATION_SEPARATOR, -1).alias(LOCATION_PIECES)
    )
    if not (for_ranking and subj.key_filter is not None):
        return split.select("year", "month", "day", *keyed)
    rows = split.select("year", "month", "day", F.inline(F.array(F.struct(*keyed))))
    return rows.filter(subj.key_filter)
