"""The message topic of wire records, as a batch or a stream.

With a broker, records come from Kafka.  Without one (local runs, tests), a
folder of Parquet files in the topic's record layout stands in for it; both
give a DataFrame with a binary `value` column, which is all the decoders use.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.log_files import MAX_FILE_AGE
from encore.schema import DEFAULT_TOPIC, TOPIC_RECORD_WITH_HEADERS_SCHEMA


def kafka_stream_options(servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "earliest",
                         fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> dict:
    """Options of the Kafka stream source for the topic.

    Starts from the earliest offset unless told otherwise, and tolerates
    offsets that expired before they were read.  `min_partitions` splits the
    topic's partitions over more tasks.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "includeHeaders": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def offsets_json(topic: str, offsets: dict[int, int] | None, default: str) -> str:
    """A Kafka offsets option: per-partition offsets as JSON, or 'earliest'/'latest'."""
    if not offsets:
        return default
    return json.dumps({topic: {str(p): o for p, o in sorted(offsets.items())}})


def kafka_batch_options(servers: str, topic: str = DEFAULT_TOPIC, start: dict[int, int] | None = None,
                        end: dict[int, int] | None = None, min_partitions: int | None = None) -> dict:
    """Options of a batch read of an offset range of the topic (default: all of it).

    Specific offsets must name every partition of the topic; ending offsets
    are exclusive.  `min_partitions` splits the topic's partitions over more tasks.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": offsets_json(topic, start, "earliest"),
        "endingOffsets": offsets_json(topic, end, "latest"),
        "failOnDataLoss": "false",
        "includeHeaders": "true",
    }
    return opts | ({"minPartitions": str(min_partitions)} if min_partitions else {})


def kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "earliest", fail_on_data_loss: bool = False,
                 max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the topic as a stream (see `kafka_stream_options`)."""
    opts = kafka_stream_options(servers, topic, starting_offsets, fail_on_data_loss, max_offsets_per_trigger, min_partitions)
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_batch(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                start: dict[int, int] | None = None, end: dict[int, int] | None = None,
                min_partitions: int | None = None) -> DataFrame:
    """Read an offset range of the topic in one batch (a backfill)."""
    return spark.read.format("kafka").options(**kafka_batch_options(servers, topic, start, end, min_partitions)).load()


def topic_folder_batch(spark: SparkSession, path: str) -> DataFrame:
    """All records of a topic folder."""
    return spark.read.schema(TOPIC_RECORD_WITH_HEADERS_SCHEMA).parquet(path)


def _file_parent(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """(folder, name) when path is a single file, else None."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent().toString()), str(p.getName())
    return None


def topic_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New record files of a topic folder as a stream; each file is taken once.

    A single file is also accepted: its folder is watched for that name only.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_WITH_HEADERS_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = _file_parent(spark, path)
    if single:
        folder, name = single
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def offset_range(records: DataFrame, start: dict[int, int] | None = None,
                 end: dict[int, int] | None = None) -> DataFrame:
    """Records with start[p] <= offset < end[p] for each partition p given.

    Partitions not named are read from earliest to latest.
    """
    cond = F.lit(True)
    for p, off in (start or {}).items():
        cond = cond & ((F.col("partition") != p) | (F.col("offset") >= off))
    for p, off in (end or {}).items():
        cond = cond & ((F.col("partition") != p) | (F.col("offset") < off))
    return records.filter(cond)
