"""Streaming ingest into the date-partitioned event table.

The topic ingest decodes each wire record (a stateless projection) and
appends it to the table with the Parquet file sink.  The sink records every
committed micro-batch in the table's metadata log, so a restart on the same
checkpoint resumes at the recorded offsets, replays nothing twice, and
readers of the table never see half-written batches.  There is no watermark:
a record however late lands in its own day's partition.

The JSON ingest reads new log files as they arrive; the file source records
the files it took in the checkpoint, so each file is taken once across
restarts.  Good lines go to the table through the exactly-once file sink.
Rejected lines go to a quarantine with file path and line number: each
micro-batch is a static read of its files, so its lines are numbered like a
batch read, and the batch overwrites only its own partition of the
quarantine, so a replayed batch cannot add its rejects twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.plans.wire import decode_records, defaulted_events, stored_from_defaulted, told_apart
from encore.schema import LOG_LINE_SCHEMA
from encore.session import ensure_folder
from encore.sinks.event_table import start_event_stream_sink
from encore.sources.log_files import MAX_FILE_AGE, numbered_rejects, relative_path, root_path, stored_judgement

DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def start_topic_ingest(records: DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None = None, cluster_by_day: bool = False) -> StreamingQuery:
    """Decode a stream of topic records and append them to the event table.

    `records` is any stream with a `value` column: Kafka, or a topic folder.
    The caller waits on the returned query (`awaitTermination`), which
    rethrows a failure.
    """
    return start_event_stream_sink(
        decode_records(records), table_path, checkpoint, trigger or DEFAULT_TRIGGER, cluster_by_day
    )


def start_mixed_ingest(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                       trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest TAB and JSON records of one topic; what is no clean event of either goes to the quarantine.

    The table keeps each event's topic, partition, offset and format, the
    quarantine the unchanged value.  Returns the two running queries (events,
    quarantine), each with its own checkpoint folder under `checkpoint`.
    """
    told, base = told_apart(records), checkpoint.rstrip("/")
    events = start_event_stream_sink(
        told.filter("format <> 'bad'"), table_path, f"{base}/events", trigger or DEFAULT_TRIGGER,
        keep=("topic", "partition", "offset", "format"))
    ensure_folder(records.sparkSession, quarantine_path)
    bad = told.filter("format = 'bad'").select("topic", "partition", "offset", "value")
    quarantine = (
        bad.writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{base}/quarantine").trigger(**(trigger or DEFAULT_TRIGGER)).start())
    return events, quarantine


def log_line_stream(spark: SparkSession, log_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files under log_root as a stream of (file_path, value) lines.

    file_path is relative to log_root, as in the batch reader.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").option(
        "maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root = root_path(spark, log_root)
    return reader.text(log_root).select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"), "value"
    )


def start_json_ingest(spark: SparkSession, log_root: str, table_path: str, quarantine_path: str,
                      checkpoint: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest new JSON log files into the event table, with a reject quarantine.

    Returns the two running queries (events, rejects); each has its own
    checkpoint folder under `checkpoint`.
    """
    lines = log_line_stream(spark, log_root, max_files_per_trigger)
    events = stored_from_defaulted(defaulted_events(lines))
    q_events = start_event_stream_sink(events, table_path, f"{checkpoint.rstrip('/')}/events",
                                       trigger or DEFAULT_TRIGGER)
    q_rejects = start_reject_quarantine(spark, log_root, quarantine_path, f"{checkpoint.rstrip('/')}/rejects",
                                       trigger, max_files_per_trigger)
    return q_events, q_rejects


def read_reject_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected lines that streams set aside: file_path, line_number and value."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(quarantine_path).select(*LOG_LINE_SCHEMA.names)


def raw_line_stream(spark: SparkSession, log_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files as a stream of (value, _file, _block) for line numbering."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").option(
        "maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(log_root).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def start_reject_quarantine(spark: SparkSession, log_root: str, quarantine_path: str, checkpoint: str,
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write rejected lines of new log files, with file path and line number."""
    root = root_path(spark, log_root)
    ensure_folder(spark, quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = stored_judgement(batch, typed=False)
        try:
            lines.count()  # stores them before two steps of one job need them at the same time
            (
                numbered_rejects(lines, root).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(quarantine_path)
            )
        finally:
            lines.unpersist()

    return (
        raw_line_stream(spark, log_root, max_files_per_trigger).writeStream
        .option("checkpointLocation", checkpoint).foreachBatch(write)
        .trigger(**(trigger or DEFAULT_TRIGGER)).start()
    )
