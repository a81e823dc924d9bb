"""Small hand-built event rows for unit tests (all names and values made up)."""

from __future__ import annotations

import datetime as dt

from encore.schema import STORED_COLUMNS, STORED_EVENT_SCHEMA

UTC = dt.timezone.utc


def event(**kw):
    """A stored event; unspecified fields take plain made-up values."""
    ts = kw.pop("ts", dt.datetime(2025, 1, 7, 12, 0, tzinfo=UTC))
    row = {
        "artist": "Artist A", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 1,
        "lastName": "Lee", "length": 200.5, "level": "free", "location": "Lakeview, TX", "method": "PUT",
        "page": "NextSong", "registration": 1.7e12, "sessionId": 10, "song": "Song A", "status": 200,
        "ts": ts, "userAgent": '"Agent/1.0 (x)"', "userId": "7",
    }
    row.update(kw)
    if ts is not None and "year" not in kw:
        d = ts.astimezone(UTC)
        row.update(year=f"{d.year:04d}", month=f"{d.month:02d}", day=f"{d.day:02d}")
    for p in ("year", "month", "day"):
        row.setdefault(p, None)
    return tuple(row[c] for c in STORED_COLUMNS)


def events_df(spark, rows):
    return spark.createDataFrame(rows, STORED_EVENT_SCHEMA)


def day(y, m, d, h=12):
    return dt.datetime(y, m, d, h, 0, tzinfo=UTC)
