"""Writing the event table: Parquet partitioned by UTC year, month and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.schema import PARTITION_COLUMNS, STORED_COLUMNS
from encore.session import ensure_folder


def write_event_table(events: DataFrame, path: str, mode: str = "errorifexists",
                      cluster_by_day: bool = False) -> None:
    """Write stored events partitioned by date; by default refuse an existing path.

    By default the input's own partitioning is kept: log files and topic
    offsets arrive grouped by day, so each task writes few day folders, and
    there is no shuffle.  With `cluster_by_day`, rows are first
    range-partitioned by date, with a hash of the row completing the range
    key so that a day holding a large share of the rows is split over many
    tasks; that costs a sampling pass and a shuffle, worth it only for input
    that is not grouped by time.
    """
    out = events.select(*STORED_COLUMNS)
    if cluster_by_day:
        out = clustered_by_day(out)
    (
        out.write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def clustered_by_day(events: DataFrame) -> DataFrame:
    """Range-partition rows by date, splitting big days by a deterministic row hash."""
    return events.repartitionByRange(*PARTITION_COLUMNS, F.xxhash64(*STORED_COLUMNS))


def write_quarantine(rejects: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rejected inputs with their origin, for inspection and replay."""
    rejects.write.mode(mode).parquet(path)


def start_event_stream_sink(events: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None,
                            cluster_by_day: bool = False, keep: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream of stored events to the partitioned table.

    The file sink commits each micro-batch atomically in its metadata log, so
    readers of the table never see half-written batches, and the checkpoint
    makes a restart resume where it stopped.  The table can be read from the
    start, also while the stream has brought nothing.  With `cluster_by_day`, each
    batch is range-partitioned by date first, giving few files per day touched.
    `keep` names further columns to store.
    """
    ensure_folder(events.sparkSession, path)
    out = events.select(*keep, *STORED_COLUMNS)
    if cluster_by_day:
        out = clustered_by_day(out)
    writer = (
        out.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITION_COLUMNS)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
