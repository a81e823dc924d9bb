"""Typed reading of one JSON log line.

A log line is *good* when it is one JSON object whose known event fields have
the right JSON type: the twelve text fields strings, the four integer fields
JSON integers within 64 bits, length and registration any JSON number.  A
field may be absent or null, and unknown keys are ignored.  Every other line,
blank ones included, is a reject.

The line is parsed once into a VARIANT, which keeps the JSON type of each
value, so a string "200" is told apart from the number 200 without a Python
parser.  The object is viewed once as a map from key to value, every entry's
type is checked in one pass, and the typed event is one cast of the object to
the event struct.  All of it is built-in expressions.

The map is referenced once, inside one `forall`: a check per field would
reference it once per field, and wherever a filter is pushed below the
projection with the definition substituted in, that means a parse per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schema import EVENT_FIELDS, RAW_EVENT_SCHEMA

PARSED = "_json"
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
ENTRIES = "_json_entries"

# Variant type names allowed per declared field kind.  Integers that fit in
# 64 bits are BIGINT; fractions and larger integers are DECIMAL or DOUBLE.
_TEXT_TYPES = ("STRING",)
_INTEGER_TYPES = ("BIGINT",)
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def _kinds() -> Column:
    """Map from event field name to its kind: 'string', 'bigint' or 'double'."""
    return F.create_map(*[x for name, kind in EVENT_FIELDS for x in (F.lit(name), F.lit(kind))])


def _entry_ok(entry: Column, kinds: Column) -> Column:
    t = F.schema_of_variant(entry["value"])
    k = kinds[entry["key"]]
    return (
        k.isNull()
        | (t == F.lit("VOID"))
        | ((k == F.lit("string")) & t.isin(*_TEXT_TYPES))
        | ((k == F.lit("bigint")) & t.isin(*_INTEGER_TYPES))
        | ((k == F.lit("double")) & (t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")))
    )


def _sealed(text: Column) -> Column:
    """The line as the first element of a JSON array whose second is the line's hash.

    The parser stops after the first JSON value.  Only a line that is exactly
    one value leaves its hash in second place, so text or objects after the
    first one are noticed.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text.cast("binary")), F.lit('"]')))


def _is_whole(sealed: Column, text: Column) -> Column:
    return F.try_variant_get(sealed, "$[1]", "string") == F.md5(text.cast("binary"))


def json_objects(lines: DataFrame, text: str = "value") -> DataFrame:
    """The lines that are exactly one JSON object, as a map `m` from key to value."""
    lines.sparkSession.conf.set(_REPEATED_KEYS, "true")
    parsed = lines.select(text, _sealed(F.col(text)).alias(PARSED))
    return parsed.filter(_is_whole(F.col(PARSED), F.col(text))).select(
        F.try_variant_get(F.col(PARSED), "$[0]", "map<string,variant>").alias("m")
    ).filter("m IS NOT NULL")


def with_judgement(lines: DataFrame, text: str = "value", typed: bool = True) -> DataFrame:
    """Add `good` and, if `typed`, the typed `event` struct to a DataFrame of JSON lines.

    `event` holds the 18 fields, NULL where absent or null; ts stays epoch
    milliseconds.  Each line is parsed once.  Of a repeated key the last value
    counts; the session is set to allow that, since unknown keys may repeat.
    Lines that were judged before, and so have `good`, come back as they are.
    """
    if "good" in lines.columns:
        return lines
    lines.sparkSession.conf.set(_REPEATED_KEYS, "true")
    kinds = _kinds()
    staged = lines.withColumn(PARSED, _sealed(F.col(text))).withColumn(
        ENTRIES, F.try_variant_get(F.col(PARSED), "$[0]", "map<string,variant>")
    )
    good = F.coalesce(
        F.col(ENTRIES).isNotNull()
        & _is_whole(F.col(PARSED), F.col(text))
        & F.forall(F.map_entries(F.col(ENTRIES)), lambda e: _entry_ok(e, kinds)),
        F.lit(False),
    )
    event = F.try_variant_get(F.col(PARSED), "$[0]", RAW_EVENT_SCHEMA.simpleString())
    # Emit both through a one-row generator: a filter on `good` then stays
    # above the generator instead of being pushed below it with the parse
    # substituted in, so each line is parsed once, not once for the filter
    # and again for the event.
    judged = F.inline(F.array(F.struct(good.alias("good"), *([event.alias("event")] if typed else []))))
    return staged.select("*", judged).drop(PARSED, ENTRIES)
