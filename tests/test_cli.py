"""The command line runs a job end to end with paths and dates as arguments."""

from __future__ import annotations

import glob
import os

from encore.__main__ import main, parser
from tests.conftest import scale_dir


def test_report_command_writes_only_the_range(spark, scratch):
    out = os.path.join(scratch, "reports")
    table = os.path.join(scale_dir("sf0.001"), "listen_events.parquet")
    assert main(["report", "--table", table, "--output", out, "--first", "2025-01-01", "--last", "2025-01-02"]) == 0
    days = sorted({p.split("event_date=")[1].split("/")[0] for p in glob.glob(f"{out}/report=*/event_date=*/*.csv")})
    assert days == ["2025-01-01", "2025-01-02"]
    assert sorted(d for d in os.listdir(out) if d.startswith("report=")) == ["report=cities", "report=songs",
                                                                       "report=users"]


def test_stream_commands_need_a_topic():
    args = parser().parse_args(["ingest", "--kafka", "b:9092", "--table", "t", "--checkpoint", "c"])
    assert (args.kafka, args.topic, args.starting_offsets, args.trigger) == ("b:9092", "listen-events", "earliest",
                                                                            "1 minute")


def test_preview_prints_bounded_report_rows(spark, capsys):
    table = os.path.join(scale_dir("sf0.001"), "listen_events.parquet")
    assert main(["preview", "--table", table, "--first", "2025-01-01", "--last", "2025-01-01", "--rows", "2"]) == 0
    out = capsys.readouterr().out
    body = [line for line in out.splitlines() if line.startswith("|") and "report" not in line]
    assert 0 < len(body) <= 6
    assert all("2025-01-01" in line for line in body)


def test_publish_json_then_ingest_from_a_topic_folder(spark, scratch):
    """JSON lines published with their format header come back as defaulted events (made-up lines)."""
    from encore.sources.event_table import read_event_table

    logs = os.path.join(scratch, "logs", "c0")
    os.makedirs(logs)
    with open(os.path.join(logs, "day.json"), "w") as f:
        f.write('{"song": "S", "page": "NextSong", "ts": 1736251200000}\n{"status": "x"}\n')
    topic, table = os.path.join(scratch, "topic"), os.path.join(scratch, "table")
    assert main(["publish", "--logs", os.path.join(scratch, "logs"), "--topic-folder", topic, "--format", "json",
                 "--rejects", os.path.join(scratch, "rejects")]) == 0
    assert main(["ingest", "--topic-folder", topic, "--table", table, "--checkpoint",
                 os.path.join(scratch, "ckpt"), "--once"]) == 0
    rows = read_event_table(spark, table).collect()
    assert [(r["song"], r["userId"], r["status"], r["day"]) for r in rows] == [("S", "", -1, "07")]
    rejects = spark.read.parquet(os.path.join(scratch, "rejects")).collect()
    assert [(r["file_path"], r["line_number"]) for r in rejects] == [("c0/day.json", 2)]


def test_streamed_jobs_run_once(spark, scratch):
    """New log files are published and ingested, with made-up good and bad lines."""
    from encore.sources.event_table import read_event_table
    from encore.streaming.ingest import read_reject_quarantine
    from encore.streaming.live_sessions import read_live_sessions

    folder = lambda name: os.path.join(scratch, name)
    os.makedirs(folder("logs"))
    with open(folder("logs/day.json"), "w") as f:
        f.write('{"song": "S", "page": "NextSong", "userId": "7", "ts": 1736251200000}\nnot an event\n')
    assert main(["publish-stream", "--logs", folder("logs"), "--topic-folder", folder("topic"), "--rejects", folder("rejects"),
                 "--checkpoint", folder("c1"), "--once"]) == 0
    assert main(["ingest", "--topic-folder", folder("topic"), "--table", folder("t1"), "--quarantine", folder("bad"),
                 "--checkpoint", folder("c2"), "--once"]) == 0
    assert main(["ingest-json-stream", "--logs", folder("logs"), "--table", folder("t2"), "--quarantine", folder("q2"),
                 "--checkpoint", folder("c3"), "--once"]) == 0
    assert main(["live-sessions", "--topic-folder", folder("topic"), "--sessions", folder("visits"), "--late", folder("late"),
                 "--checkpoint", folder("c4"), "--once"]) == 0
    for table in ("t1", "t2"):
        assert [(r.song, r.day) for r in read_event_table(spark, folder(table)).collect()] == [("S", "07")]
    for rejects in ("rejects", "q2"):
        assert [tuple(r) for r in read_reject_quarantine(spark, folder(rejects)).collect()] == [("day.json", 2, "not an event")]
    assert read_live_sessions(spark, folder("visits")).count() == 0  # the event is far older than its record


def test_erase_command_keeps_every_event(spark, scratch):
    from encore.sources.event_table import read_event_table

    old, new = os.path.join(scale_dir("sf0.001"), "listen_events.parquet"), os.path.join(scratch, "erased")
    assert main(["erase", "--table", old, "--output", new]) == 0
    assert read_event_table(spark, new).count() == read_event_table(spark, old).count()
    assert read_event_table(spark, new).where("page = 'Cancel Confirmed' and userId <> ''").isEmpty()
