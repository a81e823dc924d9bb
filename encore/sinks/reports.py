"""Daily reports as CSV: one file with a header per report and day.

The CSV options keep every key exactly: spaces are not trimmed, quotes are
doubled, line breaks stay inside quoted fields, and empty text is written as
"" while NULL is written as an empty field, so the two read back apart.
Writing overwrites only the days it covers: rerunning a range replaces just
those days.  A day of the range that no longer has rows is overwritten with a
file that holds only the header.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Written for empty text; an unquoted empty field stands for NULL.
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}

# On reading, a quoted empty field is empty text, and the null marker is one
# that an unquoted empty field maps to, too odd to be a key.
_NULL_MARKER = "\u0000\u0001no value\u0001\u0000"
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": _NULL_MARKER,
    "mode": "FAILFAST",
}


def _day_files(spark: SparkSession, path: str, depth: int) -> dict[str, frozenset[str]]:
    """The data files of each day folder under a report folder."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/*=*" * depth + "/part-*")
    found: dict[str, set[str]] = {}
    for status in pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []:
        found.setdefault(str(status.getPath().getParent().toString()), set()).add(str(status.getPath().getName()))
    return {folder: frozenset(names) for folder, names in found.items()}


def days_between(first: dt.date, last: dt.date) -> Callable[[str], bool]:
    """Whether a day folder's name (ending in its date) lies in the range."""
    return lambda folder: first.isoformat() <= folder.rpartition("=")[2] <= last.isoformat()


def write_daily_csv(report: DataFrame, path: str, partition_cols: list[str], order_cols: list,
                    covered: Callable[[str], bool] = lambda folder: False) -> None:
    """Write one sorted CSV file per value of partition_cols, replacing only those.

    A report day is one file by design, so each (report, day) is written by
    one task; days are spread over tasks by hashing.  Day folders that are
    `covered` but got no new file hold counts that no longer apply; they are
    overwritten with an empty report.
    """
    spark = report.sparkSession
    before = _day_files(spark, path, len(partition_cols))
    (
        report.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, *order_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_WRITE_OPTIONS)
        .partitionBy(*partition_cols)
        .csv(path)
    )
    after = _day_files(spark, path, len(partition_cols))
    empty = spark.createDataFrame([], report.drop(*partition_cols).schema).coalesce(1)
    for folder in sorted(before):
        if covered(folder) and after.get(folder) == before[folder]:
            empty.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(folder)


def read_daily_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read report CSV files back, empty text and NULL kept apart."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
