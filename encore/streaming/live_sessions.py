"""Listening visits published as soon as they are over, while topic records stream in.

A visit ends when its listener is silent for half an hour.  Records may arrive
up to an hour after their event, so a visit is published once events an hour
and a half younger than its last one have come in.  Spark's session windows
hold open visits in the state store and merge them as records arrive; a
watermark on the event times closes and drops them.  Records that arrive too
late, or before their own time, go to a side table.

Both outputs are written by file sinks, which commit each micro-batch once:
after a restart no visit is lost or published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.columns import in_timestamp_range, integer_text, millis_to_timestamp
from encore.operators.events import is_identified, is_play
from encore.session import ensure_folder
from encore.streaming.live_counts import DEFAULT_TRIGGER, record_fields

# Session windows also join neighbours that lie exactly the gap apart, and times are whole milliseconds.
GAP = f"{30 * 60 * 1000 - 1} milliseconds"
LATEST = "INTERVAL 1 HOUR"
WATERMARK = "1 hour 1 millisecond"

SESSION_SCHEMA = "userId string, started timestamp, ended timestamp, events bigint, plays bigint"
LATE_SCHEMA = "arrived timestamp, userId string, ts timestamp, page string"


def listener_records(records: DataFrame) -> DataFrame:
    """(arrived, userId, ts, page, on_time) of each record with a valid time and an identified listener."""
    millis = integer_text(F.col("ts"))
    fields = record_fields(records, ["page", "ts", "userId"], keep=("timestamp",))
    return (
        fields.filter(in_timestamp_range(millis) & is_identified())
        .select(F.col("timestamp").alias("arrived"), "userId", millis_to_timestamp(millis).alias("ts"), "page")
        .withColumn("on_time", F.coalesce(F.expr(f"arrived >= ts AND arrived <= ts + {LATEST}"), F.lit(False))))


def closed_sessions(records: DataFrame) -> DataFrame:
    """Streaming (userId, started, ended, events, plays), one row for each visit when it closes."""
    return (
        listener_records(records).filter("on_time").withWatermark("ts", WATERMARK)
        .groupBy("userId", F.session_window("ts", GAP))
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("events"),
             F.count_if(F.coalesce(is_play(), F.lit(False))).alias("plays"))
        .drop("session_window"))


def start_live_sessions(records: DataFrame, sessions_path: str, late_path: str, checkpoint: str,
                        trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish visits and set late records aside; returns the two running queries.

    `records` must come in the order of their arrival, as a topic gives them.
    """
    base, outputs = checkpoint.rstrip("/"), []
    late = listener_records(records).filter("NOT on_time").drop("on_time")
    for name, rows, path in (("sessions", closed_sessions(records), sessions_path), ("late", late, late_path)):
        ensure_folder(records.sparkSession, path)
        outputs.append(
            rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{base}/{name}")
            .outputMode("append").trigger(**(trigger or DEFAULT_TRIGGER)).start())
    return tuple(outputs)


def read_live_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    return spark.read.schema(SESSION_SCHEMA).parquet(sessions_path)


def read_late_records(spark: SparkSession, late_path: str) -> DataFrame:
    return spark.read.schema(LATE_SCHEMA).parquet(late_path)
