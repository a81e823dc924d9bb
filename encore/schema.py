"""Schemas of the listening log in its four shapes.

A listening event is one page request of the music service, with 18 flat
fields.  The same event appears as a JSON log line, as a TAB-joined wire
record on the message topic, and as a typed row of the date-partitioned
event table.  The song catalogue is a separate set of JSON records.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 event fields in wire order, with their types.  The wire record joins
# the fields in exactly this order, and the decoder reads them back by position.
EVENT_FIELDS: list[tuple[str, str]] = [
    ("artist", "string"),
    ("auth", "string"),
    ("firstName", "string"),
    ("gender", "string"),
    ("itemInSession", "bigint"),
    ("lastName", "string"),
    ("length", "double"),
    ("level", "string"),
    ("location", "string"),
    ("method", "string"),
    ("page", "string"),
    ("registration", "double"),
    ("sessionId", "bigint"),
    ("song", "string"),
    ("status", "bigint"),
    ("ts", "bigint"),
    ("userAgent", "string"),
    ("userId", "string"),
]

FIELD_NAMES: list[str] = [name for name, _ in EVENT_FIELDS]
TEXT_FIELDS: list[str] = [name for name, kind in EVENT_FIELDS if kind == "string"]
INTEGER_FIELDS: list[str] = [name for name, kind in EVENT_FIELDS if kind == "bigint"]
NUMBER_FIELDS: list[str] = [name for name, kind in EVENT_FIELDS if kind == "double"]

# Zero-padded UTC date strings that partition the event table.
PARTITION_COLUMNS: list[str] = ["year", "month", "day"]

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}

# A raw event as parsed from JSON: ts is still epoch milliseconds.
RAW_EVENT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in EVENT_FIELDS]
)

# A stored event: ts is a timestamp, followed by the date partition strings.
STORED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampType() if name == "ts" else _SPARK_TYPES[kind], True)
        for name, kind in EVENT_FIELDS
    ]
    + [T.StructField(name, T.StringType(), True) for name in PARTITION_COLUMNS]
)

STORED_COLUMNS: list[str] = [f.name for f in STORED_EVENT_SCHEMA.fields]

# One catalogue record per song, as written in the catalogue's JSON files.
SONG_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType(), True),
        T.StructField("num_songs", T.LongType(), True),
        T.StructField("artist_id", T.StringType(), True),
        T.StructField("artist_latitude", T.DoubleType(), True),
        T.StructField("artist_longitude", T.DoubleType(), True),
        T.StructField("artist_location", T.StringType(), True),
        T.StructField("artist_name", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("duration", T.DoubleType(), True),
        T.StructField("year", T.LongType(), True),
    ]
)

# Records as a message-topic source presents them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Record headers, and the same records with them.  A `format` header names the
# wire format of the value ('tsv' or 'json'); records without it are TAB records.
HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType(), True), T.StructField("value", T.BinaryType(), True)])
)
TOPIC_RECORD_WITH_HEADERS_SCHEMA = T.StructType(
    TOPIC_RECORD_SCHEMA.fields + [T.StructField("headers", HEADERS_TYPE, True)]
)
FORMAT_HEADER = "format"

# Raw log lines with their origin.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Default topic name and wire formats.
DEFAULT_TOPIC = "listen-events"
WIRE_FORMATS = ("tsv", "json")
