"""Every table-level analysis against the same result stated in plain SQL, on the given tables."""

from __future__ import annotations

import pytest
from encore.plans import table_jobs as tj
from tests.conftest import bag, run_sql, scale_dir


def test_monthly_trend_job_matches_parts(spark):
    """The one-run monthly job equals the separate top lists and trends."""
    sf_dir = scale_dir("sf0.01")
    out = tj.monthly_trend_job(spark, sf_dir)
    got = bag(out.collect())
    want = []
    for subject, fn, key in [("songs", tj.monthly_top_songs, "song"), ("users", tj.monthly_top_users, "userId"),
                             ("cities", tj.monthly_top_cities, "city")]:
        for r in fn(spark, sf_dir).collect():
            want.append(("top", subject, r["month_start"], None, r[key], r["rank"], r["count"]))
    for subject, fn, key in [("songs", tj.top_song_trend, "song"), ("users", tj.top_user_trend, "userId"),
                             ("cities", tj.top_city_trend, "city")]:
        for r in fn(spark, sf_dir).collect():
            month = r["event_date"].replace(day=1)
            want.append(("trend", subject, month, r["event_date"], r[key], r["rank"], r["count"]))
    assert got == bag(want)


def test_trend_sums_to_monthly_total(spark):
    sf_dir = scale_dir("sf0.01")
    trend = tj.top_user_trend(spark, sf_dir).collect()
    top = {(r["month_start"], r["userId"]): r["count"] for r in tj.monthly_top_users(spark, sf_dir).collect()}
    sums = {}
    for r in trend:
        k = (r["event_date"].replace(day=1), r["userId"])
        sums[k] = sums.get(k, 0) + r["count"]
    assert sums == top


def test_city_counts_sum_to_dated_rows(spark):
    sf_dir = scale_dir("sf0.001")
    total = sum(r["count"] for r in tj.daily_city_visits(spark, sf_dir).collect())
    _, rows = run_sql(sf_dir, "SELECT count(*) FROM listen_events WHERE year IS NOT NULL AND month IS NOT NULL "
                              "AND day IS NOT NULL")
    assert total == rows[0][0]


@pytest.mark.parametrize("name,exact_sql", [
    ("daily_song_listeners_approx", tj.DAILY_SONG_LISTENERS_EXACT_SQL),
    ("monthly_city_listeners_approx", tj.MONTHLY_CITY_LISTENERS_EXACT_SQL),
])
def test_approx_listeners_within_bounds(spark, name, exact_sql):
    sf_dir = scale_dir("sf0.01")
    got = {tuple(r[:2]): r[2] for r in getattr(tj, name)(spark, sf_dir).collect()}
    _, rows = run_sql(sf_dir, exact_sql)
    exact = {tuple(r[:2]): r[2] for r in rows}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert all(got[k] >= 1 for k in got)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_inferred_types_of_given_lines(spark):
    sf_dir = scale_dir("sf0.01")
    got = dict(tj.read_events_inferred(spark, sf_dir).collect())
    assert got["ts"] == "bigint"
    assert got["registration"] == "double"
    assert got["length"] == "double"
    assert got["status"] == "string"  # some lines write status as text
    assert got["userId"] == "string"
