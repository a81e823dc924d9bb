"""Continuous publishing of new JSON log files as wire records.

New files under the log root are read as they arrive; the checkpoint records
the files taken, so a restart sends no file twice.  Good lines become
defaulted TAB wire records on the topic; rejected lines, with their file and
line number, go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from encore.plans.wire import wire_values
from encore.sinks.topic import publish_stream_folder, publish_stream_kafka
from encore.streaming.ingest import DEFAULT_TRIGGER, log_line_stream, start_reject_quarantine


def start_publish_stream(spark: SparkSession, log_root: str, checkpoint: str, quarantine_path: str,
                         servers: str | None = None, topic_folder: str | None = None,
                         topic: str = "listen-events", trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start publishing; returns the (records, rejects) queries."""
    lines = log_line_stream(spark, log_root, max_files_per_trigger)
    values = wire_values(lines).select("value")
    base = checkpoint.rstrip("/")
    if servers:
        q = publish_stream_kafka(values, servers, f"{base}/records", topic, trigger or DEFAULT_TRIGGER)
    elif topic_folder:
        q = publish_stream_folder(values, topic_folder, f"{base}/records", topic, trigger or DEFAULT_TRIGGER)
    else:
        raise ValueError("publishing needs Kafka servers or a topic folder")
    q_rejects = start_reject_quarantine(spark, log_root, quarantine_path, f"{base}/rejects", trigger,
                                        max_files_per_trigger)
    return q, q_rejects
