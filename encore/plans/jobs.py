"""End-to-end batch jobs: publish, ingest, backfill.

Each job takes its locations as arguments.  A topic is named by a
`TopicTarget`: Kafka servers and topic name, or a folder standing in for the
topic when no broker is available.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.erasure import cancelled_listeners, without_personal_data
from encore.plans.wire import (
    decode_records,
    defaulted_events,
    raw_json_values,
    rejected_lines,
    stored_from_defaulted,
    wire_values,
)
from encore.schema import DEFAULT_TOPIC, PARTITION_COLUMNS, STORED_COLUMNS, STORED_EVENT_SCHEMA, TOPIC_RECORD_SCHEMA
from encore.session import work_dir
from encore.sinks.event_table import write_event_table, write_quarantine
from encore.sinks.topic import publish_folder, publish_kafka
from encore.sources import log_files
from encore.sources.event_table import read_event_table
from encore.sources.log_files import read_raw_lines, root_path
from encore.sources.topic import kafka_batch, offset_range, topic_folder_batch

# What tells a topic record from all others.
ORIGIN = ("topic", "partition", "offset")

# Rows that one task of a table's cleanup takes, about.
CLEANED_ROWS = 100_000


@dataclass(frozen=True)
class TopicTarget:
    """Where wire records go and come from: a Kafka topic, or a topic folder."""

    topic: str = DEFAULT_TOPIC
    servers: str | None = None
    folder: str | None = None
    wire_format: str = "tsv"
    min_partitions: int | None = None

    def send(self, values: DataFrame) -> None:
        if self.servers:
            publish_kafka(values, self.servers, self.topic, self.wire_format)
        elif self.folder:
            publish_folder(values, self.folder, self.topic, self.wire_format)
        else:
            raise ValueError("a topic target needs Kafka servers or a folder")

    def read_batch(self, spark: SparkSession, start: dict[int, int] | None = None,
                   end: dict[int, int] | None = None) -> DataFrame:
        """The topic's records, from `start` to `end` offsets per partition (default all)."""
        if self.servers:
            return kafka_batch(spark, self.servers, self.topic, start, end, self.min_partitions)
        if self.folder:
            return topic_folder_batch(spark, self.folder)
        raise ValueError("a topic target needs Kafka servers or a folder")


def publish_job(spark: SparkSession, log_root: str, target: TopicTarget,
                rejects_path: str | None = None) -> DataFrame:
    """Publish every good line under log_root as a defaulted TAB wire record.

    Bad lines never stop the job: they are written with their file and line
    number to `rejects_path` when given.  Returns the wire values sent.
    """
    raw = read_raw_lines(spark, log_root)
    lines = raw.select("value")
    values = wire_values(lines) if target.wire_format == "tsv" else raw_json_values(lines)
    target.send(values)
    if rejects_path:
        write_quarantine(numbered_rejects(spark, raw, log_root), rejects_path)
    return values


def numbered_rejects(spark: SparkSession, raw: DataFrame, log_root: str) -> DataFrame:
    """Rejected lines with file path and line number.

    The lines are scanned once to judge them and once, unparsed, to count them
    per file split.  Only rejects are joined to the counts.
    """
    return log_files.numbered_rejects(raw, root_path(spark, log_root))


def publish_lines(lines: DataFrame, target: TopicTarget, rejects_path: str | None = None) -> DataFrame:
    """Publish already-read log lines in the target's wire format."""
    values = wire_values(lines) if target.wire_format == "tsv" else raw_json_values(lines)
    target.send(values.select("value"))
    if rejects_path:
        write_quarantine(rejected_lines(lines), rejects_path)
    return values.select("value")


def ingest_json_batch(spark: SparkSession, log_root: str, table_path: str, quarantine_path: str) -> None:
    """Load raw JSON log files into the partitioned event table.

    Good lines get the publisher's defaults and go to the table; rejected
    lines go, with file path and line number, to the quarantine.  The files
    are read and parsed once, for both writes.
    """
    lines = log_files.stored_judgement(read_raw_lines(spark, log_root))
    try:
        write_event_table(stored_from_defaulted(defaulted_events(lines)), table_path)
        write_quarantine(numbered_rejects(spark, lines, log_root), quarantine_path)
    finally:
        lines.unpersist()


def topic_backfill(spark: SparkSession, target: TopicTarget, table_path: str,
                   start: dict[int, int] | None = None, end: dict[int, int] | None = None) -> None:
    """Decode an offset range of the topic (default all of it) into a new event table.

    Refuses to write into an existing table path.  Records of a topic folder
    that were published without offsets can't be read by range; asking for one
    is an error then, so that none are left out unnoticed.
    """
    records = target.read_batch(spark, start, end)
    if not target.servers and (start or end):
        if not records.filter("partition IS NULL OR offset IS NULL").isEmpty():
            raise ValueError("the topic folder has records without a partition or offset, so no range can be read")
        records = offset_range(records, start, end)
    write_event_table(decode_records(records), table_path, mode="errorifexists")


SLICE_SCHEMA = T.StructType([
    *[TOPIC_RECORD_SCHEMA[c] for c in ORIGIN], T.StructField("slice", T.IntegerType()), *STORED_EVENT_SCHEMA])


def load_topic_slice(records: DataFrame, table_path: str, number: int, start: dict[int, int] | None = None,
                     end: dict[int, int] | None = None) -> None:
    """Load an offset range of the topic as one slice of a sliced event table.

    Each slice has a folder of its own.  Loading it again replaces that folder
    and leaves all other slices alone.
    """
    events = decode_records(offset_range(records, start, end), keep=ORIGIN)
    events.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*PARTITION_COLUMNS).parquet(
        f"{table_path.rstrip('/')}/slice={number}")


def read_topic_slices(spark: SparkSession, table_path: str) -> DataFrame:
    """All slices: topic, partition and offset of each record, its slice, and the stored event."""
    return spark.read.schema(SLICE_SCHEMA).parquet(table_path).select(*SLICE_SCHEMA.names)


def clean_event_table(spark: SparkSession, table_path: str, output: str) -> None:
    """Write the event table anew, without exact copies of events and with few files per day.

    The old table is only read, so a run that fails loses nothing; readers
    move to the new one once it is complete.  The table's rows decide how
    many tasks there are.  The rows of each day, which are counted first, take
    consecutive places by their hash, so copies share a place, and each task
    gets an equal share of all places.
    """
    events = read_event_table(spark, table_path)
    days = events.groupBy(*PARTITION_COLUMNS).count().collect()
    *before, total = accumulate((day["count"] for day in days), initial=0)
    tasks = math.ceil(max(total, 1) / CLEANED_ROWS)
    places = spark.createDataFrame(
        [(*day, first) for day, first in zip(days, before)],
        "of_year string, of_month string, of_day string, rows bigint, first bigint")
    same_day = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in PARTITION_COLUMNS]
    place = F.col("first") + F.pmod(F.xxhash64(*STORED_COLUMNS), F.col("rows"))
    dealt = events.join(F.broadcast(places), same_day, "left").select(
        *STORED_COLUMNS, F.floor(place / max(total, 1) * tasks).cast("int").alias("task"))
    write_event_table(dealt.repartitionById(tasks, "task").distinct(), output)


def erase_cancelled_listeners(spark: SparkSession, table_path: str, output: str) -> None:
    """Write the event table anew, without the personal data of listeners who cancelled.

    Their events stay, for the reports.  The old table is only read, so a run
    that fails loses nothing; once readers have moved to the new one, the old
    one has to be deleted.  The listeners are stored first, so that Spark knows
    how many they are when it decides how to find their events.
    """
    events, listeners = read_event_table(spark, table_path), f"{work_dir(spark, 'cancelled')}/listeners"
    cancelled_listeners(events).write.parquet(listeners)
    found = without_personal_data(events, spark.read.schema("userId string").parquet(listeners))
    write_event_table(found, output, cluster_by_day=True)


def backfill_records(records: DataFrame, table_path: str) -> None:
    """Decode already-read topic records into a new event table."""
    write_event_table(decode_records(records), table_path, mode="errorifexists")
