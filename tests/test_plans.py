"""Plan shapes that matter at scale: pruning, pushdown, partial limits, no Python."""

from __future__ import annotations

import os
import re

import pytest

from encore.operators.counts import daily_counts
from encore.operators.ranking import top_n_within
from encore.plans import reports
from encore.plans import table_jobs as tj
from encore.sinks.event_table import write_event_table
from encore.sources.event_table import read_period
from tests.conftest import scale_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_read_period_prunes_partitions(spark, scratch):
    table = os.path.join(scratch, "table")
    write_event_table(tj.listen_events(spark, scale_dir("sf0.001")), table)
    df = read_period(spark, table, "2025-02-01", "2025-02-03")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "concat(year" in filters and "2025-02-01" in filters and "2025-02-03" in filters
    days = {(r["month"], r["day"]) for r in df.select("month", "day").distinct().collect()}
    assert days == {("02", "01"), ("02", "02"), ("02", "03")}


def test_counts_read_only_needed_columns(spark):
    df = tj.daily_user_visits(spark, scale_dir("sf0.001"))
    text = plan(df)
    assert "ReadSchema: struct<userId:string,year:string,month:string,day:string>" in text
    assert "PushedFilters" in text and "IsNotNull(userId)" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_n_limits_before_the_shuffle(spark):
    daily = daily_counts(tj.listen_events(spark, scale_dir("sf0.001")), "songs", for_ranking=True)
    text = plan(top_n_within(daily, ["event_date"], ["song"], 10))
    assert "WindowGroupLimit" in text


def test_no_python_in_json_checks(spark):
    for fn in (tj.fill_defaults, tj.encode_wire, tj.decode_wire, tj.daily_report_job):
        text = plan(fn(spark, scale_dir("sf0.001")))
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_no_single_partition_exchange(spark):
    """No window or sort gathers everything into one task."""
    for fn in (tj.daily_song_ranking, tj.daily_user_ranking, tj.daily_top_songs, tj.monthly_top_users,
               tj.top_city_trend, tj.report_preview, tj.song_play_statistics):
        text = plan(fn(spark, scale_dir("sf0.001")))
        assert "SinglePartition" not in text, fn.__name__


def test_clustered_and_plain_table_writes_hold_the_same_rows(spark, scratch):
    events = tj.listen_events(spark, scale_dir("sf0.001"))
    write_event_table(events, os.path.join(scratch, "plain"))
    write_event_table(events, os.path.join(scratch, "clustered"), cluster_by_day=True)
    from encore.sources.event_table import read_event_table
    a = sorted(map(tuple, read_event_table(spark, os.path.join(scratch, "plain")).collect()), key=str)
    b = sorted(map(tuple, read_event_table(spark, os.path.join(scratch, "clustered")).collect()), key=str)
    assert a == b and len(a) == events.count()


def test_trends_read_the_events_once(spark):
    for fn in (tj.top_song_trend, tj.top_user_trend, tj.top_city_trend, tj.top_metro_trend):
        text = plan(fn(spark, scale_dir("sf0.001")))
        assert text.count("FileScan") == 1 and text.count("Exchange hashpartitioning") <= 3, fn.__name__


def test_late_events_are_told_apart_without_decoding_again(spark):
    records = tj.topic_records(spark, scale_dir("sf0.001"))
    assert "split(" not in plan(reports.arrivals(records).filter("late = 1"))
