"""The TAB-joined wire record: encoding and decoding.

A wire record carries the 18 event fields in schema order, joined by one TAB,
with no quoting or escaping.  The encoder applies the publisher's defaults
first (empty text, -1) so every record has exactly 18 fields, and turns TAB,
CR and LF inside text into spaces so they cannot shift later fields.  The
decoder reads fields by position and tolerates short, long and non-numeric
records: missing positions and malformed numbers become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_text,
    in_timestamp_range,
    integer_text,
    millis_to_timestamp,
)
from encore.schema import EVENT_FIELDS, FIELD_NAMES

FIELD_SEPARATOR = "\t"
FIELD_COUNT = len(EVENT_FIELDS)

# Defaults the publisher writes for an absent value, per field kind.
TEXT_DEFAULT = ""
INTEGER_DEFAULT = -1
NUMBER_DEFAULT = -1.0


def with_defaults(event: str | Column = "event") -> list[Column]:
    """The 18 fields of a raw event struct with absent values defaulted."""
    e = F.col(event) if isinstance(event, str) else event
    out = []
    for name, kind in EVENT_FIELDS:
        default = {"string": TEXT_DEFAULT, "bigint": INTEGER_DEFAULT, "double": NUMBER_DEFAULT}[kind]
        out.append(F.coalesce(e[name], F.lit(default)).alias(name))
    return out


def _text(c: Column) -> Column:
    return F.regexp_replace(c, r"[\t\r\n]", " ")


def _integral_text(c: Column) -> Column:
    """A double as a plain decimal integer, truncated toward zero.

    Beyond 64 bits every double is already an integer, so printing it with
    no fraction digits loses nothing.
    """
    as_long = c.try_cast("bigint")
    return F.coalesce(as_long.cast("string"), F.format_string("%.0f", c))


def encode_columns(defaulted: dict[str, Column]) -> Column:
    """One wire value from the 18 defaulted fields (none of them NULL)."""
    parts = []
    for name, kind in EVENT_FIELDS:
        c = defaulted[name]
        if kind == "string":
            parts.append(_text(c))
        elif name == "registration":
            parts.append(_integral_text(c))
        else:
            parts.append(c.cast("string"))
    return F.concat_ws(FIELD_SEPARATOR, *parts)


def wire_parts(value: str | Column = "value") -> Column:
    """The record's payload as UTF-8 text split at every TAB, empty fields kept."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v.cast("string"), FIELD_SEPARATOR, -1)


def decode_parts(parts: Column) -> list[Column]:
    """The 18 typed event columns from split wire fields; ts as a timestamp."""
    out = []
    for i, (name, kind) in enumerate(EVENT_FIELDS):
        f = F.get(parts, i)
        if name == "ts":
            c = millis_to_timestamp(integer_text(f))
        elif kind == "bigint":
            c = integer_text(f)
        elif kind == "double":
            c = decimal_text(f)
        else:
            c = f
        out.append(c.alias(name))
    return out


def field_index(name: str) -> int:
    return FIELD_NAMES.index(name)


def quarantine_reason(text: str | Column = "_text", parts: str | Column = "_parts") -> Column:
    """Why a wire record does not decode cleanly, or NULL when it does.

    `text` is the payload as text and `parts` its split at TAB (see
    `with_wire_parts`); both are read from columns so the split happens once.
    The first reason that applies: 'empty' for a NULL or empty payload,
    'field_count' when it does not split into exactly 18 fields,
    'bad_number' for a malformed integer or decimal field, 'bad_time' when
    ts lies outside years 1 to 9999.
    """
    t = F.col(text) if isinstance(text, str) else text
    p = F.col(parts) if isinstance(parts, str) else parts
    bad_number = F.lit(False)
    for i, (name, kind) in enumerate(EVENT_FIELDS):
        f = F.get(p, i)
        if kind == "bigint":
            bad_number = bad_number | ~f.rlike(INTEGER_PATTERN) | f.try_cast("bigint").isNull()
        elif kind == "double":
            bad_number = bad_number | ~f.rlike(DECIMAL_PATTERN)
    ts = F.get(p, field_index("ts")).try_cast("bigint")
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit("empty"))
        .when(F.size(p) != FIELD_COUNT, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(~in_timestamp_range(ts), F.lit("bad_time"))
    )


def with_wire_parts(records, value: str = "value"):
    """Add `_text` (the payload as text) and `_parts` (its TAB split) once per record."""
    return records.withColumn("_text", F.col(value).cast("string")).withColumn(
        "_parts", F.split(F.col("_text"), FIELD_SEPARATOR, -1)
    )
