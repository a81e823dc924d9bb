"""Daily counts kept up to date while topic records stream in.

Each record is cut to the few fields a count needs (of its TAB fields, or of
its JSON if its header says so), counted per day and key with a streaming
aggregation, and the updated counts are published after every micro-batch.
The running totals live in Spark's state store, checkpointed with the
offsets, so a restart neither loses nor double-counts records.  There is no
watermark: a record arriving weeks late still adds to its own day.

Published rows go to an updates table partitioned by batch id.  A batch
overwrites only its own partition, so a batch replayed after a failure
rewrites identical rows instead of adding them twice.  The current counts
are, per key, the row of the latest batch that updated it.

A long-running stream piles up batch partitions.  `compact_live_counts`
writes the current counts as a snapshot that records the last batch it
covers; readers given the snapshot folder read the newest snapshot plus only
the later batch partitions (pruned by batch id), so a read stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.columns import city_of, integer_text, in_timestamp_range, utc_date_from_millis
from encore.functions.event_json import with_judgement
from encore.functions.wire import field_index, wire_parts, with_defaults
from encore.plans.wire import is_json_record
from encore.schema import FIELD_NAMES
from encore.session import ensure_folder

DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def record_fields(records: DataFrame, names: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The named fields of each record as text, splitting or parsing each record once, and the columns to `keep`."""
    if "headers" not in records.columns:
        split = records.select(*keep, wire_parts("value").alias("_parts"))
        return split.select(*keep, *[F.get(F.col("_parts"), field_index(n)).alias(n) for n in names])
    text = records.select(*keep, F.col("value").cast("string").alias("_text"), is_json_record().alias("_is_json"))
    judged = with_judgement(text.select(
        *keep, "_is_json", F.when(F.col("_is_json"), F.col("_text")).alias("_json_text"),
        F.when(~F.col("_is_json"), wire_parts("_text")).alias("_parts")), "_json_text")
    fields = dict(zip(FIELD_NAMES, with_defaults("event")))
    return judged.filter(~F.col("_is_json") | F.col("good")).select(*keep, *[
        F.when(F.col("_is_json"), fields[n].cast("string")).otherwise(F.get(F.col("_parts"), field_index(n))).alias(n)
        for n in names])


def _dated(df: DataFrame) -> DataFrame:
    ms = integer_text(F.col("ts"))
    return df.filter(in_timestamp_range(ms)).withColumn("event_date", utc_date_from_millis(ms))


def song_play_keys(records: DataFrame) -> DataFrame:
    """(event_date, song) per play record with a valid time."""
    f = _dated(record_fields(records, ["page", "song", "ts"]))
    return f.filter(F.col("page") == F.lit("NextSong")).select("event_date", "song")


def user_visit_keys(records: DataFrame) -> DataFrame:
    """(event_date, userId) per record of an identified listener with a valid time."""
    f = _dated(record_fields(records, ["ts", "userId"]))
    return f.filter(F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))).select("event_date", "userId")


def city_visit_keys(records: DataFrame) -> DataFrame:
    """(event_date, city) per record with a valid time; NULL city is one group."""
    f = _dated(record_fields(records, ["location", "ts"]))
    return f.select("event_date", city_of("location").alias("city"))


KEYERS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "songs": (song_play_keys, ["song"]),
    "users": (user_visit_keys, ["userId"]),
    "cities": (city_visit_keys, ["city"]),
}


def running_counts(records: DataFrame, subject: str) -> DataFrame:
    """Streaming (event_date, key, count) for a subject: songs, users or cities."""
    keyer, keys = KEYERS[subject]
    return keyer(records).groupBy("event_date", *keys).agg(F.count(F.lit(1)).alias("count"))


def _publisher(updates_path: str) -> Callable[[DataFrame, int], None]:
    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(updates_path)
        )

    return publish


def start_live_counts(records: DataFrame, subject: str, updates_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start keeping a subject's daily counts; updates are published per batch."""
    ensure_folder(records.sparkSession, updates_path)
    return (
        running_counts(records, subject).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(updates_path))
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


SNAPSHOT_PREFIX = "upto="


def _latest_snapshot(spark: SparkSession, snapshots: str) -> tuple[str, int] | None:
    """(path, last batch id) of the newest snapshot under the folder, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshots)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX) and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            upto = int(name[len(SNAPSHOT_PREFIX):])
            if best is None or upto > best[1]:
                best = (str(status.getPath().toString()), upto)
    return best


def latest_rows(spark: SparkSession, updates_path: str, subject: str, snapshots: str | None = None) -> DataFrame:
    """(event_date, *keys, count, batch_id): the newest published row per key."""
    _, keys = KEYERS[subject]
    schema = f"event_date date, {', '.join(f'{k} string' for k in keys)}, count bigint, batch_id bigint"
    updates = spark.read.schema(schema).parquet(updates_path)
    snap = _latest_snapshot(spark, snapshots) if snapshots else None
    if snap:
        path, upto = snap
        updates = updates.filter(F.col("batch_id") > F.lit(upto)).unionByName(spark.read.schema(schema).parquet(path))
    return updates.groupBy("event_date", *keys).agg(
        F.max_by("count", "batch_id").alias("count"), F.max("batch_id").alias("batch_id")
    )


def current_counts(spark: SparkSession, updates_path: str, subject: str, snapshots: str | None = None) -> DataFrame:
    """The latest published count per day and key."""
    _, keys = KEYERS[subject]
    latest = latest_rows(spark, updates_path, subject, snapshots)
    return latest.select("event_date", *keys, F.col("count").cast("bigint").alias("count"))


def compact_live_counts(spark: SparkSession, updates_path: str, subject: str, snapshots: str) -> str | None:
    """Write the current counts as a new snapshot under `snapshots`; returns its path.

    The snapshot is named for the last batch it covers and is complete once
    its `_SUCCESS` marker exists; readers ignore unfinished ones.  Batch
    partitions it covers can then be archived by the operator.
    """
    latest = latest_rows(spark, updates_path, subject, snapshots)
    upto = latest.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    target = f"{snapshots.rstrip('/')}/{SNAPSHOT_PREFIX}{int(upto)}"
    existing = _latest_snapshot(spark, snapshots)
    if existing and existing[1] >= upto:
        return existing[0]
    latest.write.mode("errorifexists").parquet(target)
    return target
