"""Levels, companions, lateness and slices on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from encore.__main__ import parser
from encore.operators.levels import listener_level_history
from encore.plans import jobs, reports
from encore.plans.warehouse import plays_with_catalogue
from encore.plans.wire import told_apart
from encore.schema import SONG_SCHEMA, TOPIC_RECORD_SCHEMA
from tests.rows import UTC, day, event, events_df

NO_TIME = dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)


def record(offset, value, partition=0, taken=day(2025, 1, 7)):
    return None, value if value is None else value.encode(), "listen-events", partition, offset, taken, 0


def wire(ts=1736251200000, page="NextSong", song="Song A", status="200"):
    return "\t".join(["Artist A", "Logged In", "Ann", "F", "1", "Lee", "200.5", "free", "Lakeview, TX", "PUT", page,
                      "1700000000000", "10", song, status, str(ts), "Agent", "7"])


def test_levels_join_neighbouring_days_and_copies(spark):
    rows = [event(ts=day(2025, 1, 1)), event(ts=day(2025, 1, 1)), event(ts=day(2025, 1, 5)),
            event(ts=day(2025, 1, 5, 13), level="paid"), event(ts=day(2025, 1, 5, 14)), event(ts=day(2025, 2, 1)),
            event(ts=day(2025, 3, 1), level="paid"), event(ts=NO_TIME, level="paid"), event(ts=None, level="paid"),
            event(ts=day(2025, 3, 2), level=""), event(ts=day(2025, 3, 2), userId="")]
    found = listener_level_history(events_df(spark, rows)).orderBy("valid_from").collect()
    assert [(r.level, r.events) for r in found] == [("free", 3), ("paid", 1), ("free", 2), ("paid", 1)]
    assert [r.valid_to for r in found] == [*[r.valid_from for r in found[1:]], None]


def test_levels_at_the_same_time_follow_their_names(spark):
    rows = [event(ts=day(2025, 1, 1), level=x) for x in ("paid", "free", "paid")]
    found = listener_level_history(events_df(spark, rows)).orderBy("level").collect()
    assert [(r.level, r.events) for r in found] == [("free", 1), ("paid", 2)]
    assert found[0].valid_to == found[1].valid_from and found[1].valid_to is None


@pytest.fixture(scope="module")
def many_plays():
    """(userId, sessionId, song) of 60 listeners, one of whom plays long sessions."""
    rng = random.Random(4)
    song = lambda: f"Song {int(200 * rng.random() ** 3):03d}"
    return [(str(u), s, song()) for u in range(60) for s in range(4) for _ in range(60 if u == 0 else rng.randint(1, 4))]


def shared_sessions(plays):
    sessions, shared = defaultdict(set), defaultdict(Counter)
    for user, session, song in plays:
        sessions[user, session].add(song)
    for songs in sessions.values():
        for a in songs:
            shared[a].update(songs - {a})
    return shared


def test_plays_keep_their_number_when_the_catalogue_is_ambiguous(spark):
    songs = [("S1", 1, "R1", None, None, "", "Artist A", "Song A", 1.0, 0)] * 2 + [
        (s, 1, "R1", None, None, "", "Artist A", "Song B", 1.0, 0) for s in ("S2", "S3")]
    events = events_df(spark, [event(), event(), event(song="Song B"), event(song=None), event(page="Home")])
    found = plays_with_catalogue(events, spark.createDataFrame(songs, SONG_SCHEMA)).collect()
    assert sorted((str(r.song), str(r.song_id)) for r in found) == [
        ("None", "None"), ("Song A", "S1"), ("Song A", "S1"), ("Song B", "None")]


def test_records_are_told_apart_by_their_content(spark):
    values = [wire(), '{"page":"Home","ts":5,"extra":[1]}', '{"page":"Home","ts":"5"}', '{"ts":1}{"ts":2}', "", None,
              wire(status="x"), wire() + "\tmore", '{"ts":999999999999999999}', "{}"]
    found = told_apart(spark.createDataFrame([record(k, v) for k, v in enumerate(values)], TOPIC_RECORD_SCHEMA))
    rows = found.orderBy("offset").collect()
    assert [r.format for r in rows] == ["tab", "json", "bad", "bad", "bad", "bad", "bad", "bad", "bad", "json"]
    assert (rows[1].page, rows[1].song, rows[1].status, rows[1].year) == ("Home", "", -1, "1970")
    assert all(r.page is None and r.ts is None and r.year is None for r in rows if r.format == "bad")


def test_a_slice_is_replaced_alone(spark, scratch):
    records = spark.createDataFrame([record(k, wire(), p) for k in range(4) for p in (0, 7)], TOPIC_RECORD_SCHEMA)
    middle = {0: 1, 7: 3}
    jobs.load_topic_slice(records, scratch, 1, end=middle)
    jobs.load_topic_slice(records, scratch, 2, start=middle)
    files = lambda n: {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/slice={n}") for f in names}
    first, second = files(1), files(2)
    jobs.load_topic_slice(records, scratch, 2, start=middle)
    assert files(1) == first and not {f for f in files(2) & second if "part-" in f and not f.endswith(".crc")}
    found = [(r.partition, r.offset, r.slice) for r in jobs.read_topic_slices(spark, scratch).collect()]
    assert sorted(found) == sorted((p, k, 1 if k < middle[p] else 2) for k in range(4) for p in (0, 7))


def test_only_days_with_late_events_are_reported_again(spark, scratch):
    noon, next_day = day(2025, 1, 7), day(2025, 1, 8, 0)
    eighth = int(day(2025, 1, 8).timestamp() * 1000)
    records = spark.createDataFrame(
        [record(0, wire(), taken=noon), record(1, wire(), taken=next_day), record(2, wire(eighth), taken=next_day),
         record(3, wire("x"), taken=next_day)], TOPIC_RECORD_SCHEMA)
    arrived = reports.arrivals(records)
    reports.write_arrival_reports(arrived.filter("late = 0"), scratch)
    untouched = set(os.listdir(f"{scratch}/report=songs/event_date=2025-01-08"))
    found = reports.refresh_late_reports(arrived, scratch).collect()
    assert sorted((r.report, str(r.event_date), r.key, r["count"], r.late) for r in found) == [
        ("cities", "2025-01-07", "TX", 2, 1), ("songs", "2025-01-07", "Song A", 2, 1), ("users", "2025-01-07", "7", 2, 1)]
    assert set(os.listdir(f"{scratch}/report=songs/event_date=2025-01-08")) == untouched


def test_backfill_takes_an_offset_range_and_refuses_an_existing_table(spark, scratch):
    spark.createDataFrame([record(k, wire()) for k in range(5)], TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/topic")
    args = parser().parse_args(["backfill", "--table", f"{scratch}/table", "--topic-folder", f"{scratch}/topic",
                                "--start", "0:1", "--end", "0:3,1:9"])
    assert (args.start, args.end) == ({0: 1}, {0: 3, 1: 9})
    target = jobs.TopicTarget(folder=args.topic_folder)
    jobs.topic_backfill(spark, target, args.table, args.start, args.end)
    assert spark.read.parquet(args.table).count() == 2
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.topic_backfill(spark, target, args.table)


def test_cleanup_keeps_rows_that_differ_and_changes_nothing_twice(spark, scratch):
    undated = event(ts=None, status=404)
    events_df(spark, [event(), event(), event(song="song a"), undated, undated]).write.partitionBy(
        "year", "month", "day").parquet(f"{scratch}/0")
    for k in range(2):
        jobs.clean_event_table(spark, f"{scratch}/{k}", f"{scratch}/{k + 1}")
        assert jobs.read_event_table(spark, f"{scratch}/{k + 1}").count() == 3


def test_cleanup_takes_as_many_tasks_as_the_table_needs(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "CLEANED_ROWS", 50)
    events_df(spark, [event(song=f"Song {k % 500}") for k in range(1000)]).write.partitionBy("year", "month", "day").parquet(f"{scratch}/0")
    jobs.clean_event_table(spark, f"{scratch}/0", f"{scratch}/1")
    files = [name for _, _, names in os.walk(f"{scratch}/1") for name in names if name.startswith("part-")]
    assert len(files) > 10 and jobs.read_event_table(spark, f"{scratch}/1").count() == 500


def test_cleanup_shuffles_without_sampling_the_table(spark, scratch, monkeypatch):
    """Sampling for a range partitioning would read every column of the table once more."""
    undated = event(ts=None, status=404)
    rows = [event(), event(), event(song=None), event(song=""), event(ts=day(2025, 1, 8)), undated, undated]
    events_df(spark, rows).write.partitionBy("year", "month", "day").parquet(f"{scratch}/0")
    plans = []

    def write(events, path, write=jobs.write_event_table):
        plans.append(events._jdf.queryExecution().executedPlan().toString())
        write(events, path)

    monkeypatch.setattr(jobs, "write_event_table", write)
    monkeypatch.setattr(jobs, "CLEANED_ROWS", 2)
    jobs.clean_event_table(spark, f"{scratch}/0", f"{scratch}/1")
    assert "rangepartitioning" not in plans[0] and plans[0].count("- Exchange") == 1
    found = jobs.read_event_table(spark, f"{scratch}/1")
    assert found.count() == 5 and found.exceptAll(events_df(spark, rows)).count() == 0


def test_cleanup_of_an_empty_table(spark, scratch):
    events_df(spark, []).write.parquet(f"{scratch}/0")
    jobs.clean_event_table(spark, f"{scratch}/0", f"{scratch}/1")
    assert jobs.read_event_table(spark, f"{scratch}/1").count() == 0
