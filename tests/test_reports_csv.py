"""CSV reports keep every key exactly, and a rerun replaces only its days."""

from __future__ import annotations

import datetime as dt
import glob
import os

from encore.plans import reports
from tests.rows import day, event, events_df

# Made-up titles that stress CSV quoting.
TITLES = [" padded ", "a,b", 'say "hi"', "Zoë", "line\nbreak", "", None]


def test_csv_round_trip_and_rerun(spark, scratch):
    rows = [event(song=t, ts=day(2025, 2, 14)) for t in TITLES] + [event(song="x", ts=day(2025, 2, 15))]
    df = events_df(spark, rows)
    out = os.path.join(scratch, "report")
    reports.write_song_report(df, out)
    back = {(r["event_date"], r["song"], r["count"]) for r in reports.read_song_report(spark, out).collect()}
    assert back == {(dt.date(2025, 2, 14), t, 1) for t in TITLES} | {(dt.date(2025, 2, 15), "x", 1)}
    files_15 = glob.glob(os.path.join(out, "event_date=2025-02-15", "*.csv"))
    assert len(files_15) == 1
    before = os.path.getmtime(files_15[0])
    # Rerun one day with different rows: only that day's file changes.
    reports.write_song_report(events_df(spark, [event(song="new", ts=day(2025, 2, 14))]), out)
    back = {(r["event_date"], r["song"], r["count"]) for r in reports.read_song_report(spark, out).collect()}
    assert back == {(dt.date(2025, 2, 14), "new", 1), (dt.date(2025, 2, 15), "x", 1)}
    assert glob.glob(os.path.join(out, "event_date=2025-02-15", "*.csv")) == files_15
    assert os.path.getmtime(files_15[0]) == before


def test_report_files_are_sorted_with_header(spark, scratch):
    rows = [event(song="b")] * 3 + [event(song="a")] * 3 + [event(song="c")]
    out = os.path.join(scratch, "report")
    reports.write_song_report(events_df(spark, rows), out)
    (path,) = glob.glob(os.path.join(out, "event_date=2025-01-07", "*.csv"))
    with open(path) as f:
        assert f.read().splitlines() == ["song,count", "a,3", "b,3", "c,1"]
