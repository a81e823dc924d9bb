"""From log lines to wire records, and from wire records to stored events.

These are the transforms that the publish and ingest jobs share between their
batch and streaming forms.  Every one is a projection or filter, so it runs
the same on a static DataFrame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import date_part_strings, in_timestamp_range, millis_to_timestamp, utc_date_from_millis, utc_date_from_timestamp
from encore.functions.event_json import with_judgement
from encore.functions.wire import (
    decode_parts,
    encode_columns,
    quarantine_reason,
    wire_parts,
    with_defaults,
    with_wire_parts,
)
from encore.schema import FIELD_NAMES, FORMAT_HEADER, STORED_COLUMNS


def _parsed(lines: DataFrame) -> DataFrame:
    judged = with_judgement(lines)
    return judged.withColumnRenamed("good", "_good").withColumnRenamed("event", "_event")


def defaulted_events(lines: DataFrame) -> DataFrame:
    """Good lines as 18 fields with the publisher's defaults; origin columns kept."""
    origin = [c for c in ("file_path", "line_number") if c in lines.columns]
    return _parsed(lines).filter("_good").select(*origin, *with_defaults("_event"))


def wire_values(lines: DataFrame) -> DataFrame:
    """Good lines as TAB-joined wire records: (origin..., value)."""
    d = defaulted_events(lines)
    origin = [c for c in ("file_path", "line_number") if c in d.columns]
    return d.select(*origin, encode_columns({n: F.col(n) for n in FIELD_NAMES}).alias("value"))


def raw_json_values(lines: DataFrame) -> DataFrame:
    """Good lines unchanged, for the JSON wire format: (origin..., value)."""
    origin = [c for c in ("file_path", "line_number") if c in lines.columns]
    return _parsed(lines).filter("_good").select(*origin, "value")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not good events, with their origin and text unchanged."""
    origin = [c for c in ("file_path", "line_number") if c in lines.columns]
    return _parsed(lines).filter(~F.col("_good")).select(*origin, "value")


def stored_from_defaulted(defaulted: DataFrame) -> DataFrame:
    """Defaulted raw events as stored events: ts a timestamp, UTC date strings added."""
    day = utc_date_from_millis(F.col("ts"))
    parts = date_part_strings(day)
    cols = [millis_to_timestamp("ts").alias("ts") if n == "ts" else F.col(n) for n in FIELD_NAMES]
    return defaulted.select(*cols, *[parts[p].alias(p) for p in ("year", "month", "day")])


def date_parts(lines: DataFrame) -> DataFrame:
    """(file_path, line_number, ts, year, month, day) for good lines."""
    d = defaulted_events(lines)
    day = utc_date_from_millis(F.col("ts"))
    parts = date_part_strings(day)
    return d.select(
        "file_path", "line_number", millis_to_timestamp("ts").alias("ts"),
        parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
    )


def with_date_parts(events: DataFrame, ts: str = "ts") -> DataFrame:
    """Add UTC year, month and day strings from a timestamp column."""
    parts = date_part_strings(utc_date_from_timestamp(F.col(ts)))
    return events.withColumns(parts)


def is_json_record(headers: str = "headers"):
    """The record carries the header `format: json`, so its value is a raw JSON line."""
    marker = F.struct(F.lit(FORMAT_HEADER).alias("key"), F.lit("json").cast("binary").alias("value"))
    return F.coalesce(F.array_contains(F.col(headers), marker), F.lit(False))


def decode_records(records: DataFrame, keep: tuple[str, ...] = (), wire_format: str = "auto") -> DataFrame:
    """Topic records as stored events: 18 typed columns and UTC date strings.

    `keep` names record columns to carry in front (e.g. partition, offset).
    `wire_format` is 'tsv', 'json', or 'auto': by each record's `format`
    header, TAB records when there is none.  TAB records are decoded by
    position; JSON records get the publisher's defaults.  No record is
    dropped: one that is no event keeps its place as a row of NULLs.
    """
    if wire_format == "tsv" or (wire_format == "auto" and "headers" not in records.columns):
        split = records.select(*keep, wire_parts("value").alias("_parts"))
        typed = split.select(*keep, *decode_parts(F.col("_parts")))
        return with_date_parts(typed).select(*keep, *STORED_COLUMNS)
    fmt = F.lit(True) if wire_format == "json" else is_json_record()
    staged = records.select(*keep, F.col("value").cast("string").alias("value"), fmt.alias("_is_json"))
    # Each record is split or parsed once: TAB records skip the JSON parser,
    # JSON records skip the split.
    staged = staged.withColumn("_json_text", F.when(F.col("_is_json"), F.col("value"))).withColumn(
        "_parts", F.when(~F.col("_is_json"), wire_parts("value"))
    )
    judged = with_judgement(staged, text="_json_text")
    tsv = decode_parts(F.col("_parts"))
    defaulted = with_defaults("event")
    cols = []
    for name, t, d in zip(FIELD_NAMES, tsv, defaulted):
        j = F.when(F.col("good"), millis_to_timestamp(d) if name == "ts" else d)
        cols.append(F.when(F.col("_is_json"), j).otherwise(t).alias(name))
    typed = judged.select(*keep, *cols)
    return with_date_parts(typed).select(*keep, *STORED_COLUMNS)


def told_apart(records: DataFrame) -> DataFrame:
    """Records of either format as events, without relying on headers.

    Returns topic, partition, offset, value, `format` ('tab', 'json', or 'bad'
    for a record that is no clean event of either) and the stored event, NULL
    for bad ones.
    """
    origin = ("topic", "partition", "offset", "value")
    split = with_wire_parts(records.select(*origin)).withColumn("_tab", quarantine_reason("_text", "_parts").isNull())
    judged = with_judgement(split.withColumn("_json_text", F.when(~F.col("_tab"), F.col("_text"))), "_json_text")
    in_json = F.col("good") & in_timestamp_range(F.coalesce(F.col("event")["ts"], F.lit(-1)))
    told = judged.withColumn("format", F.when(F.col("_tab"), "tab").when(in_json, "json").otherwise("bad"))
    fields = [
        F.when(F.col("format") == "tab", tab)
        .when(F.col("format") == "json", millis_to_timestamp(json) if name == "ts" else json).alias(name)
        for name, tab, json in zip(FIELD_NAMES, decode_parts(F.col("_parts")), with_defaults("event"))]
    return with_date_parts(told.select(*origin, "format", *fields)).select(*origin, "format", *STORED_COLUMNS)


def quarantined_records(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, reason, value) for records that do not decode cleanly.

    Records whose `format` header says JSON are judged as JSON events: 'empty',
    'bad_json' or 'bad_time'.
    """
    fmt = is_json_record() if "headers" in records.columns else F.lit(False)
    split = with_wire_parts(records.select("topic", "partition", "offset", "value", fmt.alias("_is_json")))
    reason = quarantine_reason("_text", "_parts")
    if "headers" in records.columns:
        split = with_judgement(split.withColumn("_json_text", F.when(F.col("_is_json"), F.col("_text"))), "_json_text")
        ts = F.coalesce(F.col("event")["ts"], F.lit(-1))
        reason = F.when(~F.col("_is_json"), reason).when(
            F.coalesce(F.col("_text"), F.lit("")) == F.lit(""), F.lit("empty")
        ).when(~F.col("good"), F.lit("bad_json")).when(~in_timestamp_range(ts), F.lit("bad_time"))
    return split.select(
        "topic", "partition", "offset", reason.alias("reason"), "value"
    ).filter(F.col("reason").isNotNull())
