"""Raw JSON log files: lines with their origin, typed events and rejects.

Log files are read as text, split across tasks like any text input.  Each
line keeps the file it came from (relative to the log root) and its 1-based
line number.  Line numbers are derived without reading a file in one task:
rows of one file split keep their order inside a task, so a line's number is
its position in its split plus the lines of the file's earlier splits, taken
from a small table with one row per split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.event_json import json_objects, with_judgement
from encore.functions.wire import with_defaults
from encore.schema import FIELD_NAMES

# File streams pass over files much older than the newest one they have seen.
# Log files can arrive late at any age, so that limit is set beyond reach.
MAX_FILE_AGE = "36500d"


def root_path(spark: SparkSession, root: str) -> str:
    """The path part of the fully qualified root, e.g. '/data/logs'."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/")


def relative_path(path_col, root_path: str):
    """Strip the root folder from a file URI, leaving e.g. 'log_data/c00/...'."""
    marker = root_path + "/"
    start = F.instr(path_col, marker)
    return F.when(start > 0, F.substr(path_col, start + F.lit(len(marker)))).otherwise(path_col)


def read_raw_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(value, _file, _block) for every line of every file under root, at any depth.

    One plain text scan; use `number_lines` to add file paths and line numbers.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(root).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def read_log_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(file_path, line_number, value) for every line of every file under root.

    Files are found at any depth.  `file_path` is relative to root.
    """
    return number_lines(read_raw_lines(spark, root, glob), root_path(spark, root))


def positioned_lines(raw: DataFrame) -> DataFrame:
    """Lines read with `_file` and `_block`, with what it takes to number them later.

    Files are told apart by two hashes of their path (96 bits), so that
    counting and joining splits never carries the path itself.
    """
    return raw.withColumns({
        "_pos": F.monotonically_increasing_id(),
        "_fid": F.xxhash64("_file"),
        "_fid2": F.hash("_file"),
    })


def numbered(some: DataFrame, positioned: DataFrame, root: str) -> DataFrame:
    """File path and line number of some of the positioned lines.

    Rows of one file split keep their order inside a task, so a line's number
    is its position within its split plus the lines of the file's earlier
    splits.  Those counts have one row per split; Spark chooses by their size
    how to join them.
    """
    splits = positioned.groupBy("_fid", "_fid2", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_fid", "_fid2").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return some.join(splits, ["_fid", "_fid2", "_block"]).select(
        relative_path(F.col("_file"), root).alias("file_path"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_number"),
        "value",
    )


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Number all lines of a static text read with `_file` and `_block` columns."""
    positioned = positioned_lines(raw)
    return numbered(positioned, positioned, root)


def numbered_rejects(raw: DataFrame, root: str) -> DataFrame:
    """File path, line number and text of the lines that are no event; only those are joined."""
    positioned = positioned_lines(raw)
    return numbered(with_judgement(positioned, typed=False).filter(~F.col("good")).drop("good", "event"), positioned, root)


def stored_judgement(raw: DataFrame, typed: bool = True) -> DataFrame:
    """Judged lines that several steps use, read and parsed once and kept on the executors' disks.

    Only rejects keep their text.  The caller unpersists the lines at the end.
    """
    judged = with_judgement(raw, typed=typed)
    return judged.withColumn("value", F.when(~F.col("good"), F.col("value"))).persist(StorageLevel.DISK_ONLY)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Lines with `good` and the typed `event` struct (NULL fields kept)."""
    return with_judgement(lines.select("file_path", "line_number", "value"))


def read_events_json(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed events and rejects.

    Returns (events, rejects): events are (file_path, line_number, 18 typed
    fields) with absent values NULL and ts in epoch milliseconds; rejects are
    (file_path, line_number, value), the line text unchanged.
    """
    parsed = parse_log_lines(lines)
    events = parsed.filter("good").select("file_path", "line_number", *[F.col("event")[n].alias(n) for n in FIELD_NAMES])
    rejects = json_line_rejects(lines)
    return events, rejects


def json_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as an event, with where they came from."""
    return parse_log_lines(lines).filter(~F.col("good")).select("file_path", "line_number", "value")


def fill_defaults(lines: DataFrame) -> DataFrame:
    """Good lines with the publisher's defaults: '' for text, -1 for numbers."""
    parsed = parse_log_lines(lines).filter("good")
    return parsed.select("file_path", "line_number", *with_defaults("event"))


def read_json_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Read every JSON log file under root with Spark's own schema inference.

    For exploring a new log source (`printSchema()` shows what was found).
    Inference reads the files once more; jobs use the declared schema.
    Malformed lines land in `_corrupt_record`.
    """
    return spark.read.option("recursiveFileLookup", "true").option("samplingRatio", "1.0").json(root)


def inferred_field_types(lines: DataFrame) -> DataFrame:
    """(field, data_type) for every top-level key of the JSON objects among the lines.

    Each value's JSON type is read from its variant form, and the types of a
    key are merged like schema inference does: integers stay 'bigint', mixed
    numbers widen to 'double', booleans stay 'boolean', any other mix (or only
    nulls, objects or arrays) is 'string'.  The merge is a plain aggregation,
    so it runs map-side and scales with the number of keys, not lines.
    """
    entries = json_objects(lines).select(F.explode("m").alias("field", "v")).select(
        "field", F.schema_of_variant("v").alias("t")
    )
    kinds = entries.select(
        "field",
        F.when(F.col("t") == "BIGINT", "int")
        .when((F.col("t") == "DOUBLE") | (F.col("t") == "FLOAT") | F.col("t").startswith("DECIMAL"), "frac")
        .when(F.col("t") == "BOOLEAN", "bool")
        .when(F.col("t") == "VOID", "null")
        .otherwise("other").alias("k"),
    )
    agg = kinds.groupBy("field").agg(
        F.max((F.col("k") == "int").cast("int")).alias("has_int"),
        F.max((F.col("k") == "frac").cast("int")).alias("has_frac"),
        F.max((F.col("k") == "bool").cast("int")).alias("has_bool"),
        F.max((F.col("k") == "other").cast("int")).alias("has_other"),
    )
    numeric = (F.col("has_int") + F.col("has_frac")) > 0
    return agg.select(
        "field",
        F.when((F.col("has_other") == 1) | (numeric & (F.col("has_bool") == 1)), "string")
        .when(F.col("has_frac") == 1, "double")
        .when(F.col("has_int") == 1, "bigint")
        .when(F.col("has_bool") == 1, "boolean")
        .otherwise("string").alias("data_type"),
    )
