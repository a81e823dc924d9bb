"""The daily reports and the monthly leader job.

The three daily reports (plays per song, events per identified listener,
events per state token) come from one scan of the event table: each row
emits one (report, key) pair per report it belongs to, and a single
aggregation counts them all, with partial counts before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.columns import city_of, date_from_parts, dated
from encore.operators.events import is_identified, is_play
from encore.operators.counts import daily_counts, monthly_totals
from encore.operators.ranking import ranking_order, top_n_within
from encore.operators.trends import leader_trend
from encore.plans.wire import decode_records
from encore.session import ensure_checkpoint_dir
from encore.sinks.reports import days_between, read_daily_csv, write_daily_csv
from encore.sources.event_table import period_filter, read_event_table

PREVIEW_ROWS = 20


def daily_reports(events: DataFrame, totals: tuple[str, ...] = ()) -> DataFrame:
    """(report, event_date, key, count, *totals) for the three daily reports.

    Keys are exact text; NULL is a key of its own (a NULL title, a location
    without a state token).  `totals` names columns to sum up for each key.
    """
    pairs = F.array(
        F.when(is_play(), F.struct(F.lit("songs").alias("report"), F.col("song").alias("key"))),
        F.when(is_identified(), F.struct(F.lit("users").alias("report"), F.col("userId").alias("key"))),
        F.struct(F.lit("cities").alias("report"), city_of("location").alias("key")),
    )
    emitted = events.filter(dated()).select(
        "year", "month", "day", *totals, F.explode(F.array_compact(pairs)).alias("p")
    ).select("year", "month", "day", *totals, F.col("p.report").alias("report"), F.col("p.key").alias("key"))
    counted = emitted.groupBy("report", "year", "month", "day", "key").agg(
        F.count(F.lit(1)).alias("count"), *[F.sum(c).alias(c) for c in totals])
    return counted.select("report", date_from_parts().alias("event_date"), "key", "count", *totals).filter(
        F.col("event_date").isNotNull()
    )


def report_preview(events: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first `rows` rows of each report and day, in report order, with rank."""
    return top_n_within(daily_reports(events), ["report", "event_date"], ["key"], rows).select(
        "report", "event_date", "key", "count", "rank"
    )


REPORT_CSV_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType(), True), T.StructField("count", T.LongType(), True),
     T.StructField("report", T.StringType(), True), T.StructField("event_date", T.DateType(), True)]
)


def daily_report_job(spark: SparkSession, table_path: str, output: str,
                     first: str | dt.date | None = None, last: str | dt.date | None = None) -> None:
    """Write the three daily reports as CSV, one sorted file per report and day.

    Only days in first..last (default: all days) are written, and only their
    files are replaced.
    """
    first, last = (d if d is None or isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (first, last))
    first, last = first or dt.date(1, 1, 1), last or dt.date(9999, 12, 31)
    report = daily_reports(read_event_table(spark, table_path).filter(period_filter(first, last)))
    write_daily_csv(report.select("key", "count", "report", "event_date"), output,
                    ["report", "event_date"], ranking_order(["key"]), days_between(first, last))


def read_daily_reports(spark: SparkSession, output: str) -> DataFrame:
    """(report, event_date, key, count) read back from the report folder."""
    return read_daily_csv(spark, output, REPORT_CSV_SCHEMA).select("report", "event_date", "key", "count")


def report_writes(spark: SparkSession, output: str) -> DataFrame:
    """(report, event_date, key, count, write): the reports, and an id of the run that wrote each row's file."""
    write = F.regexp_extract(F.col("_metadata.file_name"), r"^part-\d+-([0-9a-f-]+)", 1)
    return read_daily_csv(spark, output, REPORT_CSV_SCHEMA).select("report", "event_date", "key", "count", write.alias("write"))


ARRIVAL_CSV_SCHEMA = T.StructType([*REPORT_CSV_SCHEMA[:2], T.StructField("late", T.LongType(), True), *REPORT_CSV_SCHEMA[2:]])


def arrivals(records: DataFrame) -> DataFrame:
    """What the reports need of each topic record, and `late`: 1 if the topic took it after the event's day, else 0.

    The records are decoded once and kept in the checkpoint folder: a filter on
    `late` would otherwise be pushed below the decoding and repeat it.
    """
    ensure_checkpoint_dir(records.sparkSession)
    day_ends = (F.unix_date(date_from_parts()) + 1).cast("bigint") * F.lit(86_400_000_000)
    late = F.coalesce((F.unix_micros("timestamp") >= day_ends).cast("bigint"), F.lit(0)).alias("late")
    return decode_records(records, keep=("timestamp",)).select(
        "year", "month", "day", "page", "song", "userId", "location", late).checkpoint()


def write_arrival_reports(arrived: DataFrame, output: str) -> None:
    """Write the daily reports with a count of late events; only days in `arrived` are replaced."""
    report = daily_reports(arrived, ("late",)).select("key", "count", "late", "report", "event_date")
    write_daily_csv(report, output, ["report", "event_date"], ranking_order(["key"]))


def refresh_late_reports(arrived: DataFrame, output: str) -> DataFrame:
    """Write the reports of the days that have late events again; returns those reports, read back."""
    days = arrived.filter("late = 1").select("year", "month", "day").distinct()
    write_arrival_reports(arrived.join(days, ["year", "month", "day"], "left_semi"), output)
    dates = days.select(date_from_parts().alias("event_date"))
    return read_daily_csv(arrived.sparkSession, output, ARRIVAL_CSV_SCHEMA).join(dates, "event_date", "left_semi").select(
        "report", "event_date", "key", "count", "late")


SONG_REPORT_SCHEMA = T.StructType(
    [T.StructField("song", T.StringType(), True), T.StructField("count", T.LongType(), True),
     T.StructField("event_date", T.DateType(), True)]
)


def write_song_report(events: DataFrame, output: str) -> None:
    """Write the daily song-play report, one sorted CSV file per day present."""
    plays = daily_counts(events, "songs")
    write_daily_csv(plays.select("song", "count", "event_date"), output, ["event_date"], ranking_order(["song"]))


def read_song_report(spark: SparkSession, output: str) -> DataFrame:
    return read_daily_csv(spark, output, SONG_REPORT_SCHEMA).select("event_date", "song", "count")


# Monthly top-list sizes per subject, and how many leaders get a daily trend.
TOP_SIZES = {"songs": 10, "users": 5, "cities": 10}
TREND_LEADERS = 5


def ranked_daily_counts(events: DataFrame) -> DataFrame:
    """(report, event_date, key, count) of all three reports, NULL keys left out."""
    return daily_reports(events).filter(F.col("key").isNotNull())


def monthly_outputs_from(daily_all: DataFrame) -> DataFrame:
    """Monthly top lists and leader trends from the daily counts of all reports.

    kind 'top' rows hold each month's leaders with their month totals; kind
    'trend' rows hold each of the top five's count on every day of its month.
    All three subjects come from one scan and one aggregation of the event
    table; monthly totals roll up from the daily counts.
    """
    parts = []
    for name, n in TOP_SIZES.items():
        daily = daily_all.filter(F.col("report") == F.lit(name)).select("event_date", "key", "count")
        monthly = monthly_totals(daily, ["key"])
        top = top_n_within(monthly, ["month_start"], ["key"], n)
        parts.append(top.select(
            F.lit("top").alias("kind"), F.lit(name).alias("subject"), "month_start",
            F.lit(None).cast("date").alias("event_date"), "key",
            F.col("rank").cast("bigint").alias("rank"), F.col("count").cast("bigint").alias("count"),
        ))
        trend = leader_trend(daily, ["key"], TREND_LEADERS)
        parts.append(trend.select(
            F.lit("trend").alias("kind"), F.lit(name).alias("subject"),
            F.trunc("event_date", "month").alias("month_start"), "event_date", "key", "rank", "count",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_trend_job(spark: SparkSession, table_path: str, output: str) -> None:
    """Write the monthly top lists and leader trends as tables under output.

    The daily counts (one row per report, day and key, far smaller than the
    event table) are persisted for the run, so the table is scanned once
    although six results and two outputs are built from it; lost blocks are
    recomputed from lineage.
    """
    daily_all = ranked_daily_counts(read_event_table(spark, table_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = monthly_outputs_from(daily_all)
        result.filter(F.col("kind") == "top").drop("event_date").write.mode("overwrite").partitionBy(
            "subject").parquet(f"{output.rstrip('/')}/top")
        result.filter(F.col("kind") == "trend").write.mode("overwrite").partitionBy("subject").parquet(
            f"{output.rstrip('/')}/trend")
    finally:
        daily_all.unpersist()


def read_monthly_outputs(spark: SparkSession, output: str) -> DataFrame:
    base = output.rstrip("/")
    columns = "kind string, month_start date, key string, rank bigint, count bigint, subject string"
    top = spark.read.schema(columns).parquet(f"{base}/top").withColumn("event_date", F.lit(None).cast("date"))
    trend = spark.read.schema(f"event_date date, {columns}").parquet(f"{base}/trend")
    cols = ["kind", "subject", "month_start", "event_date", "key", "rank", "count"]
    return top.select(*cols).unionByName(trend.select(*cols))

