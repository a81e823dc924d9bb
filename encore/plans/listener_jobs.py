"""Analyses of how listeners come back, move through pages and find songs.

As in `table_jobs`, each function takes a Spark session and the folder of the
tables, and a `*_SQL` constant states the same result in plain SQL where one can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import anomalies, fuzzy_titles, last_play, skips, summaries
from encore.operators import funnels as page_paths
from encore.operators.erasure import CANCEL_PAGE, PERSONAL
from encore.plans import jobs
from encore.plans.table_jobs import _DATE, _IDENT, _PLAY, listen_events, songs
from encore.session import work_dir
from encore.sources.event_table import read_event_table

_TIMED = "ts IS NOT NULL AND epoch_ms(ts) <> -1"
_MONTH_OF = "CAST(date_trunc('month', timezone('UTC', {})) AS DATE)"


def last_play_before_page(spark: SparkSession, tables: str) -> DataFrame:
    """The song that each listener had played last before each other page request."""
    return last_play.last_play_before_page(listen_events(spark, tables))


LAST_PLAY_BEFORE_PAGE_SQL = f"""
WITH known AS (SELECT * FROM listen_events WHERE {_IDENT} AND {_TIMED}), plays AS (
  SELECT userId, ts AS played_at, song, artist FROM known WHERE {_PLAY}
  QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY song NULLS LAST, artist NULLS LAST) = 1
), pages AS (SELECT userId, sessionId, ts, page FROM known WHERE page <> 'NextSong')
SELECT pages.*, song, artist, played_at FROM pages ASOF LEFT JOIN plays ON pages.userId = plays.userId AND ts >= played_at
"""


def listener_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the listeners of each month, and estimate from that how many are active again in later months."""
    out = work_dir(spark, "monthly-listeners")
    summaries.summarise_listeners(listen_events(spark, tables), out)
    return summaries.retention(spark, out)


def session_length_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the session lengths of each day, and merge that into monthly percentiles."""
    out = work_dir(spark, "session-lengths")
    summaries.summarise_session_lengths(listen_events(spark, tables), out)
    return summaries.session_length_percentiles(spark, out)


def page_funnels(spark: SparkSession, tables: str) -> DataFrame:
    """How many sessions of each month get through each step of three paths."""
    return page_paths.page_funnels(listen_events(spark, tables))


PAGE_FUNNELS_SQL = f"""
WITH e AS (
  SELECT userId, sessionId, ts, page FROM listen_events WHERE {_IDENT} AND sessionId <> -1 AND {_TIMED}
), s AS (SELECT userId, sessionId, {_MONTH_OF.format("min(ts)")} AS month_start FROM e GROUP BY ALL
), f(funnel, p1, p2, p3) AS (
  VALUES {", ".join(f"('{name}', {', '.join(repr(p) for p in steps)})" for name, steps in page_paths.FUNNELS.items())}
), a AS (SELECT userId, sessionId, funnel, p1, p2, p3, min(ts) AS t1 FROM e JOIN f ON page = p1 GROUP BY ALL
), b AS (SELECT a.*, min(ts) AS t2 FROM a LEFT JOIN e ON a.userId = e.userId AND a.sessionId = e.sessionId AND page = p2 AND ts >= t1 GROUP BY ALL
), c AS (SELECT b.*, min(ts) AS t3 FROM b LEFT JOIN e ON b.userId = e.userId AND b.sessionId = e.sessionId AND page = p3 AND ts >= t2 GROUP BY ALL
)
SELECT month_start, f.funnel, step, [f.p1, f.p2, f.p3][step] AS page, count([t1, t2, t3][step]) AS sessions
FROM s CROSS JOIN f CROSS JOIN (VALUES (1), (2), (3)) n(step)
LEFT JOIN c ON c.userId = s.userId AND c.sessionId = s.sessionId AND c.funnel = f.funnel GROUP BY ALL
"""


def play_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a song was played far more than on the same weekday of other weeks."""
    return anomalies.play_anomalies(listen_events(spark, tables))


PLAY_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT {_DATE} AS event_date, song, count(*) AS plays FROM listen_events
  WHERE {_PLAY} AND song IS NOT NULL AND epoch_ms(ts) IS DISTINCT FROM -1 AND {_DATE} IS NOT NULL GROUP BY ALL
), u AS (
  SELECT d.event_date, d.song, d.plays, CAST(median(coalesce(o.plays, 0)) AS BIGINT) AS usual
  FROM d CROSS JOIN (SELECT unnest(range(-28, 29, 7)) AS apart) LEFT JOIN d o ON o.song = d.song AND o.event_date = d.event_date + CAST(apart AS INT)
  GROUP BY ALL
)
SELECT *, (plays - usual) / sqrt(usual + 1) AS score FROM u WHERE score >= 5
"""


def catalogue_fuzzy_match(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue titles nearest to each played title that has no record."""
    return fuzzy_titles.fuzzy_titles(listen_events(spark, tables), songs(spark, tables))


def song_skips(spark: SparkSession, tables: str) -> DataFrame:
    """How often each song is played, and how often listeners move on before it ends."""
    return skips.song_skips(listen_events(spark, tables))


SONG_SKIPS_SQL = f"""
WITH p AS (SELECT DISTINCT userId, ts, song, artist, length FROM listen_events WHERE {_PLAY} AND {_IDENT} AND {_TIMED}
), t AS (SELECT userId, ts, lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS following FROM (SELECT DISTINCT userId, ts FROM p))
SELECT song, artist, count(*) AS plays, count(*) FILTER ((epoch_us(following) - epoch_us(ts)) / 1e6 < length) AS skips
FROM p JOIN t USING (userId, ts) GROUP BY ALL
"""


def erase_cancelled_listeners(spark: SparkSession, tables: str) -> DataFrame:
    """The event table, written anew without the personal data of listeners who cancelled."""
    out = f"{work_dir(spark, 'erased')}/table"
    jobs.erase_cancelled_listeners(spark, f"{tables}/listen_events.parquet", out)
    return read_event_table(spark, out)


_GONE = f"userId <> '' AND userId IN (SELECT userId FROM listen_events WHERE page = '{CANCEL_PAGE}' AND userId IS NOT NULL)"
ERASE_CANCELLED_LISTENERS_SQL = f"""
SELECT * REPLACE ({", ".join(
    f"CASE WHEN {_GONE} THEN {value!r} ELSE {column} END AS {column}"
    for column, value in PERSONAL.items())})
FROM listen_events
"""
