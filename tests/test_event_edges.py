"""Edge cases of filters, location pieces, counts, ranks and trends on built rows."""

from __future__ import annotations

import datetime as dt

from encore.operators import counts
from encore.operators.events import identified_events, song_plays, with_city
from encore.operators.ranking import rank_all, top_n_within
from encore.operators.trends import monthly_top, top_trend
from encore.plans.reports import daily_reports, report_preview
from tests.rows import day, event, events_df

D = dt.date(2025, 1, 7)


def test_logged_out_event_counts_only_for_cities(spark):
    rows = [event(userId="", location=None, auth="Logged Out", page="Home"), event()]
    df = events_df(spark, rows)
    assert identified_events(df).count() == 1
    users = {tuple(r) for r in counts.daily_user_visits(df).collect()}
    assert users == {(D, "7", 1)}
    cities = {tuple(r) for r in counts.daily_city_visits(df).collect()}
    assert cities == {(D, None, 1), (D, "TX", 1)}
    assert {r["city"] for r in monthly_top(df, "cities", 10).collect()} == {"TX"}


def test_city_is_second_piece_exactly(spark):
    locs = ["Northfield", "A-B, XX-YY", "a, b, c", "Northfield,TX", "", "Oak, ca", None, "X, "]
    df = events_df(spark, [event(location=loc) for loc in locs])
    got = [r["city"] for r in with_city(df).select("city").collect()]
    assert got == [None, "XX-YY", "b", None, None, "ca", None, ""]


def test_metro_in_two_states_gives_two_groups(spark):
    df = events_df(spark, [event(location="Springfield, IL"), event(location="Springfield, MO"),
                           event(location="Nowhere")])
    got = {tuple(r) for r in counts.daily_metro_visits(df).collect()}
    assert got == {(D, "Springfield", "IL", 1), (D, "Springfield", "MO", 1)}


def test_song_keys_are_exact(spark):
    rows = [event(song="Song A", artist="X"), event(song="Song A", artist="Y"), event(song=None),
            event(song=""), event(song="song a"), event(song="Song A ", page="NextSong "),
            event(song="Song A", page="nextsong")]
    df = events_df(spark, rows)
    assert song_plays(df).count() == 5
    got = {tuple(r) for r in counts.daily_song_plays(df).collect()}
    assert got == {(D, "Song A", 2), (D, None, 1), (D, "", 1), (D, "song a", 1)}


def test_copies_are_counted_and_undated_rows_left_out(spark):
    rows = [event(), event(), event(ts=None)]
    df = events_df(spark, rows)
    assert {tuple(r) for r in counts.daily_song_plays(df).collect()} == {(D, "Song A", 2)}


def test_ties_break_on_text_order(spark):
    rows = [event(userId="10"), event(userId="9"), event(userId="5"), event(userId="5")]
    ranked = top_n_within(counts.daily_user_visits(events_df(spark, rows)), ["event_date"], ["userId"], 2)
    assert [(r["userId"], r["rank"]) for r in ranked.orderBy("rank").collect()] == [("5", 1), ("10", 2)]


def test_rank_all_matches_brute_force(spark):
    """Distributed ranks equal a plain sort, over many tasks and tie groups."""
    import random
    rnd = random.Random(7)
    data = [(dt.date(2025, 1, 1 + rnd.randrange(3)), f"k{rnd.randrange(400)}", rnd.randrange(5))
            for _ in range(3000)]
    data = list({(d, k): (d, k, c) for d, k, c in data}.values())
    df = spark.createDataFrame(data, "event_date date, key string, count long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {(r["event_date"], r["key"]): r["rank"] for r in rank_all(df, ["event_date"], ["key"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    want = {}
    for d in {x[0] for x in data}:
        rows = sorted((x for x in data if x[0] == d), key=lambda x: (-x[2], x[1]))
        for i, x in enumerate(rows, 1):
            want[(d, x[1])] = i
    assert got == want


def test_trend_fills_idle_days_of_short_and_long_months(spark):
    rows = [event(ts=day(2024, 2, 3)), event(ts=day(2024, 2, 3)), event(ts=day(2025, 1, 30))]
    trend = top_trend(events_df(spark, rows), "songs", 5).collect()
    feb = [r for r in trend if r["event_date"].month == 2]
    jan = [r for r in trend if r["event_date"].month == 1]
    assert len(feb) == 29 and len(jan) == 31
    assert sum(r["count"] for r in feb) == 2 and sum(r["count"] for r in jan) == 1
    assert {r["rank"] for r in trend} == {1}


def test_day_boundary_is_utc(spark):
    rows = [event(ts=dt.datetime(2025, 1, 7, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)),
            event(ts=dt.datetime(2025, 1, 8, 0, 0, 0, tzinfo=dt.timezone.utc))]
    got = {tuple(r) for r in counts.daily_song_plays(events_df(spark, rows)).collect()}
    assert got == {(D, "Song A", 1), (dt.date(2025, 1, 8), "Song A", 1)}


def test_reports_from_one_scan_and_preview_order(spark):
    rows = [event(userId="", location=None), event(song="B"), event(song="B"), event(song=None)]
    df = events_df(spark, rows)
    got = {tuple(r) for r in daily_reports(df).collect()}
    assert got == {
        ("songs", D, "Song A", 1), ("songs", D, "B", 2), ("songs", D, None, 1),
        ("users", D, "7", 3),
        ("cities", D, None, 1), ("cities", D, "TX", 3),
    }
    preview = [(r["key"], r["rank"]) for r in report_preview(df).filter("report = 'songs'").orderBy("rank").collect()]
    assert preview == [("B", 1), (None, 2), ("Song A", 3)]
