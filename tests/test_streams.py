"""Streaming ingest, restarts, late records and live counts over a topic folder.

Topic records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from encore.schema import TOPIC_RECORD_SCHEMA
from encore.sources.event_table import read_event_table
from encore.sources.topic import topic_folder_stream
from encore.streaming import live_counts
from encore.streaming.ingest import start_json_ingest, start_topic_ingest

NOW = {"availableNow": True}


def wire(song: str, ts_ms: int, user: str = "7", page: str = "NextSong", location: str = "Oak, CA") -> str:
    fields = ["A", "Logged In", "Ann", "F", "1", "Lee", "200.5", "free", location, "PUT", page, "1700000000000",
              "3", song, "200", str(ts_ms), "ua", user]
    return "\t".join(fields)


def add_records(spark, folder, values, first_offset=0):
    now = dt.datetime(2025, 1, 1)
    rows = [(None, v.encode(), "listen-events", 0, first_offset + i, now, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


JAN_7 = 1736251200000  # 2025-01-07 12:00 UTC
NOV_3 = 1730635200000  # 2024-11-03 12:00 UTC


def test_restart_adds_each_record_once(spark, scratch):
    topic, table, ckpt = (os.path.join(scratch, p) for p in ("topic", "table", "ckpt"))
    add_records(spark, topic, [wire("S1", JAN_7), wire("S1", JAN_7)])
    start_topic_ingest(topic_folder_stream(spark, topic), table, ckpt, NOW).awaitTermination()
    assert read_event_table(spark, table).count() == 2
    # A late record arrives weeks after its day, then a restart with nothing new.
    add_records(spark, topic, [wire("S2", NOV_3)], first_offset=2)
    start_topic_ingest(topic_folder_stream(spark, topic), table, ckpt, NOW).awaitTermination()
    start_topic_ingest(topic_folder_stream(spark, topic), table, ckpt, NOW).awaitTermination()
    rows = read_event_table(spark, table).collect()
    assert len(rows) == 3
    late = [r for r in rows if r["song"] == "S2"][0]
    assert (late["year"], late["month"], late["day"]) == ("2024", "11", "03")
    assert os.path.isdir(os.path.join(table, "year=2024", "month=11", "day=03"))


KAFKA_COLUMNS = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int,
    headers array<struct<key: string, value: binary>>"""


def test_ingest_takes_a_stream_with_the_columns_of_the_kafka_source(spark, scratch):
    source, now = os.path.join(scratch, "kafka"), dt.datetime(2025, 1, 7, 12)
    event = json.dumps({"page": "Home", "song": None, "userId": "8", "ts": JAN_7})
    rows = [(None, wire("S1", JAN_7).encode(), "listen-events", 0, 0, now, 0, None),
            (b"k", wire("S2", JAN_7).encode(), "listen-events", 3, 0, now, 1, [("format", b"tsv"), ("trace", None)]),
            (None, event.encode(), "listen-events", 5, 9, now, 0, [("format", b"json")]),
            (None, None, "listen-events", 5, 10, now, 0, [])]
    spark.createDataFrame(rows, KAFKA_COLUMNS).write.parquet(source)
    for headers, found in ((True, [None, "S1", "S2", None]), (False, ["S1", "S2"])):
        stream = spark.readStream.schema(KAFKA_COLUMNS).parquet(source)
        if not headers:  # as the source gives them without `includeHeaders`
            stream = stream.drop("headers").filter("partition < 5")
        table = os.path.join(scratch, f"table-{headers}")
        start_topic_ingest(stream, table, f"{table}-checkpoint", NOW).awaitTermination()
        songs = [r.song or None for r in read_event_table(spark, table).collect()]
        assert sorted(songs, key=str) == sorted(found, key=str)


def test_live_counts_are_exact_across_batches_and_restarts(spark, scratch):
    topic, updates, ckpt = (os.path.join(scratch, p) for p in ("topic", "updates", "ckpt"))
    add_records(spark, topic, [wire("S1", JAN_7), wire("S1", JAN_7), wire("S2", JAN_7, page="Home")])
    q = live_counts.start_live_counts(topic_folder_stream(spark, topic), "songs", updates, ckpt, NOW)
    q.awaitTermination()
    add_records(spark, topic, [wire("S1", JAN_7), wire("S1", NOV_3), wire("S3", -99999999999999999)], 3)
    for _ in range(2):
        q = live_counts.start_live_counts(topic_folder_stream(spark, topic), "songs", updates, ckpt, NOW)
        q.awaitTermination()
    got = {tuple(r) for r in live_counts.current_counts(spark, updates, "songs").collect()}
    assert got == {(dt.date(2025, 1, 7), "S1", 3), (dt.date(2024, 11, 3), "S1", 1)}


def test_json_stream_takes_each_file_once(spark, scratch):
    logs, out = os.path.join(scratch, "logs"), os.path.join(scratch, "out")
    os.makedirs(os.path.join(logs, "c0"))
    with open(os.path.join(logs, "c0", "a.json"), "w") as f:
        f.write(json.dumps({"song": "S1", "page": "NextSong", "ts": JAN_7}) + "\nbroken\n")
    args = (spark, logs, f"{out}/table", f"{out}/rejects", f"{out}/ckpt", NOW)
    for q in start_json_ingest(*args):
        q.awaitTermination()
    with open(os.path.join(logs, "c0", "b.json"), "w") as f:
        f.write("{}\n")
    for _ in range(2):
        for q in start_json_ingest(*args):
            q.awaitTermination()
    rows = read_event_table(spark, f"{out}/table").orderBy("song").collect()
    assert [(r["song"], r["userId"], r["itemInSession"]) for r in rows] == [("", "", -1), ("S1", "", -1)]
    assert rows[0]["ts"] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    rejects = spark.read.parquet(f"{out}/rejects").select("file_path", "line_number", "value").collect()
    assert [tuple(r) for r in rejects] == [("c0/a.json", 2, "broken")]


def test_streamed_rejects_are_found_in_one_read(spark, scratch):
    from encore.streaming.ingest import read_reject_quarantine, start_reject_quarantine

    os.makedirs(f"{scratch}/logs")
    for name in ("a", "b"):
        with open(f"{scratch}/logs/{name}.json", "w") as f:
            f.write("{}\n\nbroken\n{}\nbroken\n")  # made-up lines
    q = start_reject_quarantine(spark, f"{scratch}/logs", f"{scratch}/rejects", f"{scratch}/checkpoint", NOW)
    q.awaitTermination()
    assert sum(p["numInputRows"] for p in q.recentProgress) == 10
    found = read_reject_quarantine(spark, f"{scratch}/rejects").collect()
    assert sorted(map(tuple, found)) == [(f"{x}.json", n, v) for x in "ab" for n, v in ((2, ""), (3, "broken"), (5, "broken"))]


def test_batch_and_stream_ingest_agree(spark, scratch):
    from encore.plans.jobs import backfill_records
    topic = os.path.join(scratch, "topic")
    add_records(spark, topic, [wire("S1", JAN_7), "a\tb", wire("S2", NOV_3), wire("S1", JAN_7)])
    start_topic_ingest(topic_folder_stream(spark, topic), f"{scratch}/streamed", f"{scratch}/ckpt",
                       NOW).awaitTermination()
    backfill_records(spark.read.parquet(topic), f"{scratch}/batch")
    a = sorted(map(tuple, read_event_table(spark, f"{scratch}/streamed").collect()), key=str)
    b = sorted(map(tuple, read_event_table(spark, f"{scratch}/batch").collect()), key=str)
    assert a == b and len(a) == 4


def test_compacted_counts_equal_full_read(spark, scratch):
    topic, updates, ckpt, snaps = (os.path.join(scratch, p) for p in ("topic", "updates", "ckpt", "snaps"))
    add_records(spark, topic, [wire("S1", JAN_7), wire("S2", JAN_7)])
    live_counts.start_live_counts(topic_folder_stream(spark, topic), "songs", updates, ckpt, NOW).awaitTermination()
    assert live_counts.compact_live_counts(spark, updates, "songs", snaps).endswith("upto=0")
    add_records(spark, topic, [wire("S1", JAN_7), wire("S3", NOV_3)], 2)
    live_counts.start_live_counts(topic_folder_stream(spark, topic), "songs", updates, ckpt, NOW).awaitTermination()
    full = {tuple(r) for r in live_counts.current_counts(spark, updates, "songs").collect()}
    bounded = {tuple(r) for r in live_counts.current_counts(spark, updates, "songs", snaps).collect()}
    assert full == bounded == {(dt.date(2025, 1, 7), "S1", 2), (dt.date(2025, 1, 7), "S2", 1),
                               (dt.date(2024, 11, 3), "S3", 1)}


def test_consumer_reads_json_and_tab_records_by_header(spark, scratch):
    """Raw JSON lines published with a format header ingest like the JSON loader."""
    from encore.plans.jobs import TopicTarget, publish_lines
    from encore.plans.wire import defaulted_events, stored_from_defaulted

    lines = spark.createDataFrame(
        [("f", 1, json.dumps({"song": "S1", "page": "NextSong", "ts": JAN_7, "status": 200})),
         ("f", 2, "broken"), ("f", 3, "{}")],
        "file_path string, line_number bigint, value string")
    topic = os.path.join(scratch, "topic")
    publish_lines(lines, TopicTarget(folder=topic, wire_format="json"))
    publish_lines(lines, TopicTarget(folder=topic, wire_format="tsv"))
    start_topic_ingest(topic_folder_stream(spark, topic), f"{scratch}/table", f"{scratch}/ckpt",
                       NOW).awaitTermination()
    got = sorted(map(tuple, read_event_table(spark, f"{scratch}/table").collect()), key=str)
    want = sorted(map(tuple, stored_from_defaulted(defaulted_events(lines)).collect()), key=str)
    assert got == sorted(want + want, key=str) and len(got) == 4


def test_replayed_batch_rewrites_its_own_rows(spark, scratch):
    """Publishing the same batch id twice (a replay after a failure) leaves one copy."""
    updates = os.path.join(scratch, "updates")
    publish = live_counts._publisher(updates)
    first = spark.createDataFrame([(dt.date(2025, 1, 7), "S1", 2)], "event_date date, song string, count long")
    later = spark.createDataFrame([(dt.date(2025, 1, 7), "S1", 5)], "event_date date, song string, count long")
    publish(first, 0)
    publish(later, 1)
    publish(later, 1)
    rows = spark.read.parquet(updates).collect()
    assert sorted((r["batch_id"], r["count"]) for r in rows) == [(0, 2), (1, 5)]
    assert [tuple(r) for r in live_counts.current_counts(spark, updates, "songs").collect()] == [
        (dt.date(2025, 1, 7), "S1", 5)]
