"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  None depends on the session time
zone: days are computed from epoch milliseconds with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00.000 UTC and 9999-12-31 23:59:59.999 UTC,
# the range a Spark timestamp can hold.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999
MILLIS_PER_DAY = 86400000

# Wire-field shapes: an optional minus sign and digits for integers; a decimal
# number, optionally with an exponent, for length and registration.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

# Separator between metro area and state token(s) in a location.
LOCATION_SEPARATOR = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_timestamp_range(millis: str | Column) -> Column:
    m = _col(millis)
    return m.between(F.lit(MIN_EPOCH_MILLIS), F.lit(MAX_EPOCH_MILLIS))


def millis_to_timestamp(millis: str | Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside years 1 to 9999."""
    m = _col(millis)
    return F.when(in_timestamp_range(m), F.timestamp_millis(m))


def seconds_to_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds as a timestamp; NULL outside years 1 to 9999."""
    s = _col(seconds)
    ok = s.between(F.lit(MIN_EPOCH_MILLIS // 1000), F.lit(MAX_EPOCH_MILLIS // 1000))
    return F.when(ok, F.timestamp_seconds(s))


def utc_date_from_millis(millis: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds (floor division, so -1 is 1969-12-31)."""
    m = _col(millis)
    days = (m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)
    return F.when(in_timestamp_range(m), F.date_from_unix_date(days.cast("int")))


def utc_date_from_timestamp(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_date_from_millis(F.unix_millis(_col(ts)))


def date_part_strings(date: str | Column) -> dict[str, Column]:
    """Zero-padded year, month and day strings of a date, as the table is partitioned."""
    d = _col(date)
    return {
        "year": F.lpad(F.year(d).cast("string"), 4, "0"),
        "month": F.lpad(F.month(d).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    }


def date_from_parts(year: str | Column = "year", month: str | Column = "month",
                    day: str | Column = "day") -> Column:
    """Date named by the partition strings; NULL when any is NULL or invalid."""
    text = F.concat(_col(year), F.lit("-"), _col(month), F.lit("-"), _col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def month_from_parts(year: str | Column = "year", month: str | Column = "month") -> Column:
    """First day of the month named by the partition strings."""
    text = F.concat(_col(year), F.lit("-"), _col(month), F.lit("-01"))
    return F.try_to_date(text, "yyyy-MM-dd")


def dated(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Predicate: the three date columns name a day that exists (a partition filter on the table)."""
    return (F.col(year).isNotNull() & F.col(month).isNotNull() & F.col(day).isNotNull()
            & date_from_parts(year, month, day).isNotNull())


def location_piece(location: str | Column, index: int) -> Column:
    """Piece `index` of the location split at every ', '; NULL when absent."""
    return F.get(F.split(_col(location), LOCATION_SEPARATOR, -1), index)


def city_of(location: str | Column = "location") -> Column:
    """The reports' 'city': the state token after the first ', ' of the location."""
    return location_piece(location, 1)


def metro_of(location: str | Column = "location") -> Column:
    """The metro area: the text before the first ', ' of the location."""
    return location_piece(location, 0)


def has_metro(location: str | Column = "location") -> Column:
    """Predicate: the location names a metro and a state."""
    return F.instr(_col(location), LOCATION_SEPARATOR) > 0


def integer_text(text: str | Column) -> Column:
    """A decimal integer within 64 bits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def decimal_text(text: str | Column) -> Column:
    """A decimal number as a double, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
