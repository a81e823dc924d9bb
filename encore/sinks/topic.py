"""Publishing wire records to the message topic.

Records are sent without a key, with a `format` header that names the wire
format of the value, so a consumer can tell TAB records from raw JSON lines.
With a broker the Kafka sink is used; without one, records are appended as
Parquet files in the topic's record layout to a folder that the topic readers
of this package accept as a stand-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.schema import DEFAULT_TOPIC, FORMAT_HEADER
from encore.session import ensure_folder


def format_headers(wire_format: str):
    """The record headers that name the wire format of the value."""
    return F.array(F.struct(F.lit(FORMAT_HEADER).alias("key"), F.lit(wire_format).cast("binary").alias("value")))


def as_kafka_records(values: DataFrame, wire_format: str = "tsv") -> DataFrame:
    """(value, headers) as the Kafka sink takes them; records carry no key."""
    return values.select(F.col("value").cast("string").alias("value"), format_headers(wire_format).alias("headers"))


def as_topic_records(values: DataFrame, topic: str = DEFAULT_TOPIC, wire_format: str = "tsv") -> DataFrame:
    """Keyless topic records (key, value, topic, timestamp, headers) from a `value` text column."""
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("timestamp"),
        format_headers(wire_format).alias("headers"),
    )


def publish_kafka(values: DataFrame, servers: str, topic: str = DEFAULT_TOPIC, wire_format: str = "tsv") -> None:
    """Send each `value` as one keyless record to the topic, in one batch."""
    as_kafka_records(values, wire_format).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()


def publish_folder(values: DataFrame, path: str, topic: str = DEFAULT_TOPIC, wire_format: str = "tsv") -> None:
    """Append each `value` as one keyless record to a topic folder."""
    as_topic_records(values, topic, wire_format).write.mode("append").parquet(path)


def publish_stream_kafka(values: DataFrame, servers: str, checkpoint: str,
                         topic: str = DEFAULT_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Stream each `value` to the topic; the checkpoint keeps restarts from resending."""
    writer = (
        as_kafka_records(values).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def publish_stream_folder(values: DataFrame, path: str, checkpoint: str,
                          topic: str = DEFAULT_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Stream each `value` into a topic folder, exactly once per input file."""
    ensure_folder(values.sparkSession, path)
    writer = (
        as_topic_records(values, topic).writeStream.format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
