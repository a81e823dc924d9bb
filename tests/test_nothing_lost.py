"""Records that are odd, old or late reach the table or a quarantine, on small built inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from encore.functions.columns import seconds_to_timestamp
from encore.functions.event_json import with_judgement
from encore.operators import counts
from encore.operators.trends import monthly_top
from encore.plans import jobs, reports, wire
from encore.schema import STORED_COLUMNS, STORED_EVENT_SCHEMA
from encore.sinks.event_table import write_event_table
from encore.sources.event_table import period_filter, read_event_table
from encore.sources.topic import topic_folder_batch, topic_folder_stream
from encore.streaming import live_counts
from encore.streaming.ingest import start_json_ingest, start_topic_ingest

NOW = {"availableNow": True}
TIME = 1736942400000  # 2025-01-15 12:00:00 UTC


def event(**fields):
    # A made-up play.
    return {"page": "NextSong", "song": "Tide", "userId": "7", "location": "Bow, NH", "ts": TIME, **fields}


def stored(spark, rows):
    """Stored events with the given columns; the rest is NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in STORED_COLUMNS) for r in rows], STORED_EVENT_SCHEMA)


def dated(day, **fields):
    year, month, d = day.split("-")
    return {"page": "NextSong", "song": "Tide", "userId": "7", "location": "Bow, NH", "year": year, "month": month, "day": d, **fields}


# Made-up lines: what each is, and whether it is exactly one event object.
LINES = [
    ('{"page":"NextSong"}', True), ('  {"page":"NextSong"} \r', True), ("{}", True), ('{"a":1,"a":2}', True),
    ('{"page":"NextSong"}{"page":"Home"}', False), ('{"page":"Home"},{"page":"Home"}', False), ('{"song":"x"} junk }', False),
    ('{"song":"x"}]', False), ('{"song":"x"', False), ("[{}]", False), ("", False), ("null", False), ('{"status":"200"}', False),
]


def test_a_good_line_is_exactly_one_object(spark):
    judged = with_judgement(spark.createDataFrame([(x,) for x, _ in LINES], "value string")).collect()
    assert {r.value: r.good for r in judged} == dict(LINES)


def test_numbers_followed_by_a_line_break_are_no_numbers(spark):
    fields = ["x"] * 18
    for k, v in {4: "1", 6: "1.5", 11: "2", 12: "3", 14: "200\n", 15: str(TIME)}.items():
        fields[k] = v
    record = spark.createDataFrame([("t", 0, 0, "\t".join(fields).encode())], "topic string, partition int, offset long, value binary")
    assert wire.decode_records(record).first().status is None
    assert [r.reason for r in wire.quarantined_records(record).collect()] == ["bad_number"]


def test_json_records_are_decoded_counted_or_quarantined(spark, scratch):
    good, bad = json.dumps(event()), '{"page":'
    jobs.TopicTarget(folder=f"{scratch}/topic", wire_format="json").send(spark.createDataFrame([(good,), (bad,)], "value string"))
    records = topic_folder_batch(spark, f"{scratch}/topic")
    assert sorted(str(r.song) for r in wire.decode_records(records).collect()) == ["None", "Tide"]
    assert [(r.reason, bytes(r.value)) for r in wire.quarantined_records(records).collect()] == [("bad_json", bad.encode())]
    live_counts.start_live_counts(topic_folder_stream(spark, f"{scratch}/topic"), "songs", f"{scratch}/u", f"{scratch}/c", NOW).awaitTermination()
    found = live_counts.current_counts(spark, f"{scratch}/u", "songs").collect()
    assert [tuple(r) for r in found] == [(dt.date(2025, 1, 15), "Tide", 1)]


def test_a_range_of_records_without_offsets_is_refused(spark, scratch):
    target = jobs.TopicTarget(folder=f"{scratch}/topic")
    target.send(spark.createDataFrame([("x",)], "value string"))
    with pytest.raises(ValueError, match="offset"):
        jobs.topic_backfill(spark, target, f"{scratch}/table", start={0: 0})
    jobs.topic_backfill(spark, target, f"{scratch}/table")
    assert read_event_table(spark, f"{scratch}/table").count() == 1
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.topic_backfill(spark, target, f"{scratch}/table")


def test_old_files_are_read_by_streams(spark, scratch):
    os.makedirs(f"{scratch}/logs")
    args = (spark, f"{scratch}/logs", f"{scratch}/table", f"{scratch}/rejects", f"{scratch}/checkpoint", NOW)
    for name, days_old in (("new.json", 0), ("old.json", 400)):
        with open(f"{scratch}/logs/{name}", "w") as out:
            out.write(json.dumps(event(song=name)) + "\nnot json\n")
        at = dt.datetime.now().timestamp() - days_old * 86400
        os.utime(f"{scratch}/logs/{name}", (at, at))
        for query in start_json_ingest(*args):
            query.awaitTermination()
    assert {r.song for r in read_event_table(spark, f"{scratch}/table").collect()} == {"new.json", "old.json"}
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert sorted((r.file_path, r.line_number) for r in rejects) == [("new.json", 2), ("old.json", 2)]


def test_an_ingest_stopped_half_way_goes_on(spark, scratch):
    for partition in range(8):
        spark.createDataFrame([(f"{partition}".encode(),)], "value binary").coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    args = (f"{scratch}/table", f"{scratch}/checkpoint")
    first = start_topic_ingest(topic_folder_stream(spark, f"{scratch}/topic", 1), *args, {"processingTime": "1 hour"})
    while first.isActive and not any(p["numInputRows"] for p in first.recentProgress):
        first.awaitTermination(1)
    first.stop()
    assert read_event_table(spark, args[0]).count() < 8
    start_topic_ingest(topic_folder_stream(spark, f"{scratch}/topic", 1), *args, NOW).awaitTermination()
    assert sorted(r.artist for r in read_event_table(spark, args[0]).collect()) == list("01234567")


def test_days_that_do_not_exist_count_nowhere(spark):
    events = stored(spark, [dated("2025-02-28"), dated("2025-02-30")])
    assert events.filter(period_filter("2025-02-01", "2025-03-31")).count() == 1
    for subject in ("songs", "users", "cities", "metros"):
        assert [r["count"] for r in counts.monthly_counts(events, subject).collect()] == [1]
    assert [r["count"] for r in monthly_top(events, "songs", 3).collect()] == [1]


def test_a_rerun_replaces_the_report_of_a_day_without_plays(spark, scratch):
    days = ["2025-02-01", "2025-02-02"]
    write_event_table(stored(spark, [dated(d) for d in days]), f"{scratch}/a")
    write_event_table(stored(spark, [dated(days[0]), dated(days[1], page="Home")]), f"{scratch}/b")
    reports.daily_report_job(spark, f"{scratch}/a", f"{scratch}/out")
    reports.daily_report_job(spark, f"{scratch}/b", f"{scratch}/out", days[1], days[1])
    songs = reports.read_daily_reports(spark, f"{scratch}/out").filter("report = 'songs'").collect()
    assert [str(r.event_date) for r in songs] == days[:1]
    left = [f for _, _, names in os.walk(f"{scratch}/out/report=songs/event_date={days[1]}") for f in names if f.endswith(".csv")]
    assert len(left) == 1


def test_a_key_of_control_characters_reads_back(spark, scratch):
    write_event_table(stored(spark, [dated("2025-02-01", song="\u0000"), dated("2025-02-01", song=None)]), f"{scratch}/t")
    reports.daily_report_job(spark, f"{scratch}/t", f"{scratch}/out")
    songs = reports.read_daily_reports(spark, f"{scratch}/out").filter("report = 'songs'").collect()
    assert {r.key for r in songs} == {"\u0000", None}


def test_seconds_as_time(spark):
    row = spark.range(1).select(F.unix_millis(seconds_to_timestamp(F.lit(TIME // 1000))).alias("t"), seconds_to_timestamp(F.lit(10 ** 15)).alias("n"))
    assert tuple(row.first()) == (TIME, None)
