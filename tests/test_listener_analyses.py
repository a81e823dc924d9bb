"""Last plays, funnels, anomalies, fuzzy titles, stored summaries and live visits, on built rows and against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators.anomalies import play_anomalies
from encore.operators.funnels import page_funnels
from encore.operators.fuzzy_titles import fuzzy_titles
from encore.operators.last_play import last_play_before_page
from encore.operators.skips import song_skips
from encore.operators.summaries import (
    retention,
    session_length_percentiles,
    summarise_listeners,
    summarise_session_lengths,
)
from encore.plans.jobs import erase_cancelled_listeners
from encore.schema import SONG_SCHEMA, TOPIC_RECORD_SCHEMA
from encore.sinks.event_table import write_event_table
from encore.sources.event_table import read_event_table
from encore.sources.topic import topic_folder_stream
from encore.streaming.live_sessions import read_late_records, read_live_sessions, start_live_sessions
from tests.rows import UTC, day, event, events_df

START = dt.datetime(2025, 1, 30, 12, tzinfo=UTC)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_last_play_crosses_days_and_breaks_ties_by_name(spark):
    rows = [
        event(ts=at(0), song="B", artist=None), event(ts=at(0), song="B", artist="Z"), event(ts=at(0), song="C", artist="A"),
        event(ts=at(0), song=None, artist="A"), event(ts=at(0), page="Home"), event(ts=at(-1), page="Login"),
        event(ts=at(60 * 24 * 9), page="Help", sessionId=None), event(ts=at(60 * 24 * 9), page="Help", sessionId=None),
        event(ts=at(60 * 24 * 10), song=None, artist=None), event(ts=at(60 * 24 * 10 + 1), page="nextsong"),
        event(ts=at(5), page="Home", userId="8"), event(ts=at(5), page="Home", userId=""), event(ts=at(5), page=None),
        event(ts=None, page="Home"), event(ts=dt.datetime(1969, 12, 31, 23, 59, 59, 999000, UTC), page="Home"),
    ]
    found = Counter((r.userId, r.page, r.song, r.artist, r.played_at is not None) for r in last_play_before_page(events_df(spark, rows)).collect())
    assert found == {("7", "Home", "B", "Z", True): 1, ("7", "Login", None, None, False): 1, ("7", "Help", "B", "Z", True): 2,
                     ("7", "nextsong", None, None, True): 1, ("8", "Home", None, None, False): 1}


def test_a_busy_listener_is_searched_day_by_day(spark):
    plan = last_play_before_page(events_df(spark, [event()]))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"last\(play#\d+, true\) windowspecdefinition\(userId#\d+, date#\d+, ts#\d+", plan)


def test_funnel_steps_need_their_order(spark):
    path = lambda user, *pages: [event(userId=user, ts=at(k), page=p) for k, p in enumerate(pages)]
    rows = [
        *path("a", "Home", "Help", "NextSong", "Home", "Add to Playlist", "Add to Playlist"), *path("b", "NextSong", "Home", "Add to Playlist"),
        *path("c", "Upgrade", "Home", "Submit Upgrade", "Upgrade"), *path("d", "home", "NextSong"),
        event(userId="e", ts=at(0), page="Cancel"), event(userId="e", ts=at(0), page="Home"), event(userId="e", ts=at(60 * 48), page="Cancel Confirmed"),
        event(userId="f", sessionId=-1, page="Home"), event(userId="g", ts=at(60 * 48), page=None),
    ]
    found = {(r.month_start.month, r.funnel, r.step): r.sessions for r in page_funnels(events_df(spark, rows + rows)).collect()}
    assert {k: n for k, n in found.items() if n} == {
        (1, "playlist", 1): 4, (1, "playlist", 2): 1, (1, "playlist", 3): 1, (1, "upgrade", 1): 4, (1, "upgrade", 2): 1,
        (1, "cancel", 1): 4, (1, "cancel", 2): 1, (1, "cancel", 3): 1}
    assert len(found) == 18


def test_a_jump_is_found_and_a_weekly_peak_is_not(spark):
    rows = []
    for week in range(9):
        saturday = dt.datetime(2025, 1, 4, 12, tzinfo=UTC) + dt.timedelta(weeks=week)
        rows += [event(ts=saturday, song="Weekly")] * 30 + [event(ts=saturday, song="Steady")] * (40 if week == 4 else 3)
    rows += [event(ts=day(2025, 1, 8), song="Once")] * 5 + [event(ts=day(2025, 1, 8), song="Few")] * 4
    found = {r.song: (r.event_date.isoformat(), r.plays, r.usual, r.score) for r in play_anomalies(events_df(spark, rows)).collect()}
    assert found == {"Steady": ("2025-02-01", 40, 3, 18.5), "Once": ("2025-01-08", 5, 0, 5.0)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_fuzzy_titles_equal_all_pairs(spark):
    rng = random.Random(8)
    made_up = lambda: "".join(rng.choices("abé 中", k=rng.randrange(0, 13)))
    titles = ["", "a", "The Long Road" * 40, *[made_up() for _ in range(250)]]
    played = ["the long roadd" + "The Long Road" * 39, "A", "Ab", *[made_up() for _ in range(150)], *titles[5:15], *[t.upper() for t in titles[20:40]]]
    plays, known = Counter(s for s in played * 2 if s), {*titles}
    expected = set()
    for song in plays.keys() - known:
        distance = {t: edits(song.lower(), t.lower()) for t in known if abs(len(t) - len(song)) < 3}
        least = min(distance.values(), default=9)
        expected |= {(song, t, d, plays[song]) for t, d in distance.items() if d == least <= 2}
    songs = spark.createDataFrame([(str(k), 1, "a", None, None, "", "A", t, 1.0, 0) for k, t in enumerate(titles)], SONG_SCHEMA)
    found = fuzzy_titles(events_df(spark, [event(song=s) for s in played * 2]), songs).collect()
    assert {*map(tuple, found)} == expected and len(found) == len(expected)


def test_retention_from_stored_months(spark, scratch):
    rng = random.Random(9)
    active = {(str(rng.randrange(40_000)), month) for _ in range(120_000) for month in (rng.choice([1, 2, 5]),)}
    events = spark.createDataFrame([(u, "2025", f"0{m}", "07") for u, m in active] + [("", "2025", "03", "07"), ("1", None, None, None)],
                                   "userId string, year string, month string, day string")
    for months in (["01", "02", "03"], ["05"], ["05"]):  # later months are added without the earlier ones
        summarise_listeners(events.filter(F.col("month").isin(months)), scratch)
    by_month = defaultdict(set)
    for user, month in active:
        by_month[month].add(user)
    found = {(r.month_start.month, r.later_month.month): r.listeners for r in retention(spark, scratch).collect()}
    assert found.keys() == {(a, b) for a in by_month for b in by_month if a <= b}
    for (a, b), n in found.items():
        assert abs(n - len(by_month[a] & by_month[b])) <= 0.02 * len(by_month[a] | by_month[b])


def test_session_percentiles_from_stored_days(spark, scratch):
    lengths = [round(random.Random(k).expovariate(1 / 900), 3) for k in range(20_000)]
    sessions = spark.createDataFrame(list(enumerate(lengths)), "sessionId long, seconds double").withColumns({
        "userId": F.lit("7"), "began": F.expr("timestamp_seconds(1735693200 + sessionId * 120)")})  # from 2025-01-01 01:00 UTC on
    events = sessions.select("userId", "sessionId", F.explode(F.array(
        "began", F.expr("timestamp_micros(unix_micros(began) + cast(round(seconds * 1000) as bigint) * 1000)"), "began")).alias("ts"))
    summarise_session_lengths(events, scratch)
    for r in session_length_percentiles(spark, scratch).collect():
        assert r.month_start == dt.date(2025, 1, 1) and r.sessions == len(lengths)
        assert sum(x < r.seconds - 1e-6 for x in lengths) <= (r.percentile + 0.5) / 100 * len(lengths)
        assert sum(x <= r.seconds + 1e-6 for x in lengths) >= (r.percentile - 0.5) / 100 * len(lengths)


def record(user: str, minutes: float, page: str = "NextSong", delay: float = 0) -> tuple[bytes, dt.datetime]:
    fields = [""] * 10 + [page, "", "", "", "", str(round(at(minutes).timestamp() * 1000)), "", user]
    return "\t".join(fields).encode(), at(minutes + delay).replace(tzinfo=None)


@pytest.mark.parametrize("steps", [1, 3])
def test_visits_are_published_once_when_they_close(spark, scratch, steps):
    ms = 1 / 60_000
    records = [
        record("a", 0), record("a", 30 - ms, "Home"), record("a", 60 - ms, "Home"), record("a", 10, delay=60),  # the gap before 60 is half an hour
        record("b", 0, delay=60 + ms), record("b", 0, delay=-1), record("", 0), record("c", 70, "Home"),
        record("d", 160 - ms), record("a", 30, delay=400), record("e", 160, "Home"),
    ]
    records.sort(key=lambda r: r[1])
    topic, sessions, late = (os.path.join(scratch, p) for p in ("topic", "sessions", "late"))
    size = -(-len(records) // steps)
    for k in range(0, len(records), size):
        rows = [(None, value, "listen-events", 0, k + i, arrived, 0) for i, (value, arrived) in enumerate(records[k:k + size])]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        for _ in range(2):  # each time also restarted with nothing new
            for q in start_live_sessions(topic_folder_stream(spark, topic), sessions, late, os.path.join(scratch, "checkpoint"), {"availableNow": True}):
                q.awaitTermination()
    found = sorted((r.userId, r.events, r.plays, round((r.ended - r.started).total_seconds() / 60, 3)) for r in read_live_sessions(spark, sessions).collect())
    assert found == [("a", 1, 0, 0.0), ("a", 3, 2, 30.0), ("c", 1, 0, 0.0)]
    assert sorted(r.userId for r in read_late_records(spark, late).collect()) == ["a", "b", "b"]


def test_skips_end_a_song_early_also_past_midnight(spark):
    midnight = dt.datetime(2025, 1, 31, tzinfo=UTC)
    after = lambda seconds: midnight + dt.timedelta(seconds=seconds)
    rows = [
        event(ts=after(-100), song="late", length=200.0), event(ts=after(-100), song="late", length=200.0),
        event(ts=after(-100), song="beside", length=None, sessionId=11), event(ts=after(50), song="whole", length=150.0),
        event(ts=after(200), song="whole", length=150.0), event(ts=after(201), song=None, length=-1.0),
        event(ts=after(202), song=None, length=9.0), event(ts=after(203), song="other", userId="8"),
        event(ts=after(204), song="nobody", userId=""), event(ts=after(205), page="Home"), event(ts=None, song="late"),
    ]
    found = {r.song: (r.plays, r.skips) for r in song_skips(events_df(spark, rows)).collect()}
    assert found == {"late": (1, 1), "beside": (1, 0), "whole": (2, 1), None: (2, 0), "other": (1, 0)}


def test_erasure_leaves_no_personal_data_and_all_events(spark, scratch):
    """Names and places are made up for the test."""
    rows = [
        event(page="Cancel Confirmed"), event(ts=at(0), location=None), event(ts=at(0), location=None), event(ts=None),
        event(userId="70", firstName="Bo"), event(userId="", page="Cancel Confirmed", firstName=None), event(userId=None, lastName="Oak"),
    ]
    write_event_table(events_df(spark, rows), f"{scratch}/old")
    erase_cancelled_listeners(spark, f"{scratch}/old", f"{scratch}/new")
    erase_cancelled_listeners(spark, f"{scratch}/new", f"{scratch}/again")
    gone = dict(firstName="", lastName="", gender="", location="", userAgent="", userId="", registration=-1.0)
    want = Counter([event(page="Cancel Confirmed", **gone), *[event(ts=at(0), **gone)] * 2, event(ts=None, **gone), *rows[4:]])
    plain = lambda table: Counter(map(tuple, read_event_table(spark, f"{scratch}/{table}").withColumn("ts", F.unix_millis("ts")).collect()))
    millis = lambda row: tuple(round(x.timestamp() * 1000) if isinstance(x, dt.datetime) else x for x in row)
    assert plain("new") == plain("again") == Counter(map(millis, want.elements()))
    assert "year=2025" in os.listdir(f"{scratch}/new")
