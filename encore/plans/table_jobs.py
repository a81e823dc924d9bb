"""Analyses over a folder of tables, one function per result.

Each function takes a Spark session and the folder that holds the tables
(`listen_events`, `topic_records`, `log_lines`, `songs`, each a Parquet file
or folder named `<table>.parquet`) and returns a DataFrame.  Nothing is
collected.

Beside each function that has one, a `*_SQL` constant states the same result
in plain SQL over views named after the tables (DuckDB dialect); tests run it
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import city_of
from encore.operators import catalogue, counts, reach, sessions
from encore.operators.events import identified_events as _identified
from encore.operators.events import song_plays as _song_plays
from encore.operators.events import subject, with_event_time
from encore.operators.ranking import rank_all, top_n_within
from encore.operators.trends import monthly_top, top_trend
from encore.plans import jobs, reports, wire
from encore.schema import EVENT_FIELDS, FIELD_NAMES, LOG_LINE_SCHEMA, SONG_SCHEMA, TOPIC_RECORD_SCHEMA
from encore.session import work_dir
from encore.sinks.event_table import write_quarantine
from encore.sources import log_files
from encore.sources.event_table import period_filter, read_event_table
from encore.sources.event_table import read_period as _read_period


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def listen_events(spark: SparkSession, tables: str) -> DataFrame:
    return read_event_table(spark, table_path(tables, "listen_events"))


def log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(table_path(tables, "log_lines"))


def topic_records(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table_path(tables, "topic_records"))


def songs(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(SONG_SCHEMA).parquet(table_path(tables, "songs"))


# SQL fragments shared by the SQL statements below.
_DATE = "TRY_CAST(year || '-' || month || '-' || day AS DATE)"
_MONTH = "TRY_CAST(year || '-' || month || '-01' AS DATE)"
_CITY = "string_split(location, ', ')[2]"
_METRO = "string_split(location, ', ')[1]"
_DATED = "year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"
_PLAY = "page = 'NextSong'"
_IDENT = "userId IS NOT NULL AND userId <> ''"
_HAS_METRO = "strpos(location, ', ') > 0"


# ---------------------------------------------------------------- row filters

def song_plays(spark: SparkSession, tables: str) -> DataFrame:
    """Song plays: rows whose page is exactly NextSong, unchanged."""
    return _song_plays(listen_events(spark, tables))


SONG_PLAYS_SQL = f"SELECT * FROM listen_events WHERE {_PLAY}"


def identified_events(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of listeners with a user id, unchanged."""
    return _identified(listen_events(spark, tables))


IDENTIFIED_EVENTS_SQL = f"SELECT * FROM listen_events WHERE {_IDENT}"


def event_city(spark: SparkSession, tables: str) -> DataFrame:
    """(location, city) for every row: the reports' 'city' is the state token."""
    return listen_events(spark, tables).select("location", city_of("location").alias("city"))


EVENT_CITY_SQL = f"SELECT location, {_CITY} AS city FROM listen_events"


def read_period(spark: SparkSession, tables: str, first: str = "2025-01-01",
                last: str = "2025-03-31") -> DataFrame:
    """Rows dated first..last; on the partitioned table only those days are read."""
    return _read_period(spark, table_path(tables, "listen_events"), first, last)


READ_PERIOD_SQL = (
    "SELECT * FROM listen_events WHERE year || '-' || month || '-' || day "
    "BETWEEN '2025-01-01' AND '2025-03-31'"
)


# ------------------------------------------------------------- daily counts

def daily_song_plays(spark: SparkSession, tables: str) -> DataFrame:
    return counts.daily_song_plays(listen_events(spark, tables))


DAILY_SONG_PLAYS_SQL = f"""
SELECT {_DATE} AS event_date, song, count(*) AS count
FROM listen_events WHERE {_PLAY} AND {_DATED}
GROUP BY ALL
"""


def daily_user_visits(spark: SparkSession, tables: str) -> DataFrame:
    return counts.daily_user_visits(listen_events(spark, tables))


DAILY_USER_VISITS_SQL = f"""
SELECT {_DATE} AS event_date, userId, count(*) AS count
FROM listen_events WHERE {_IDENT} AND {_DATED}
GROUP BY ALL
"""


def daily_city_visits(spark: SparkSession, tables: str) -> DataFrame:
    return counts.daily_city_visits(listen_events(spark, tables))


DAILY_CITY_VISITS_SQL = f"""
SELECT {_DATE} AS event_date, {_CITY} AS city, count(*) AS count
FROM listen_events WHERE {_DATED}
GROUP BY ALL
"""


def daily_metro_visits(spark: SparkSession, tables: str) -> DataFrame:
    return counts.daily_metro_visits(listen_events(spark, tables))


DAILY_METRO_VISITS_SQL = f"""
SELECT {_DATE} AS event_date, {_METRO} AS metro, {_CITY} AS state, count(*) AS count
FROM listen_events WHERE {_HAS_METRO} AND {_DATED}
GROUP BY ALL
"""


# ----------------------------------------------------------- monthly counts

def monthly_song_plays(spark: SparkSession, tables: str) -> DataFrame:
    return counts.monthly_song_plays(listen_events(spark, tables))


MONTHLY_SONG_PLAYS_SQL = f"""
SELECT {_MONTH} AS month_start, song, count(*) AS count
FROM listen_events WHERE {_PLAY} AND {_DATED}
GROUP BY ALL
"""


def monthly_user_visits(spark: SparkSession, tables: str) -> DataFrame:
    return counts.monthly_user_visits(listen_events(spark, tables))


MONTHLY_USER_VISITS_SQL = f"""
SELECT {_MONTH} AS month_start, userId, count(*) AS count
FROM listen_events WHERE {_IDENT} AND {_DATED}
GROUP BY ALL
"""


def monthly_city_visits(spark: SparkSession, tables: str) -> DataFrame:
    return counts.monthly_city_visits(listen_events(spark, tables))


MONTHLY_CITY_VISITS_SQL = f"""
SELECT {_MONTH} AS month_start, {_CITY} AS city, count(*) AS count
FROM listen_events WHERE {_DATED}
GROUP BY ALL
"""


def monthly_metro_visits(spark: SparkSession, tables: str) -> DataFrame:
    return counts.monthly_metro_visits(listen_events(spark, tables))


MONTHLY_METRO_VISITS_SQL = f"""
SELECT {_MONTH} AS month_start, {_METRO} AS metro, {_CITY} AS state, count(*) AS count
FROM listen_events WHERE {_HAS_METRO} AND {_DATED}
GROUP BY ALL
"""


# ---------------------------------------------------------------- rankings

def _ranked_sql(period: str, period_name: str, key_sql: dict[str, str], where: str, limit: int | None) -> str:
    keys = ", ".join(f"{expr} AS {name}" for name, expr in key_sql.items())
    names = ", ".join(key_sql)
    order = ", ".join(f"{k} ASC NULLS FIRST" for k in key_sql)
    cut = f"WHERE rank <= {limit}" if limit else ""
    return f"""
WITH c AS (
  SELECT {period} AS {period_name}, {keys}, count(*) AS count
  FROM listen_events WHERE {where} AND {_DATED}
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY {period_name} ORDER BY count DESC, {order}) AS rank FROM c
)
SELECT {period_name}, {names}, count, rank FROM r {cut}
"""


def _daily_ranked(spark: SparkSession, tables: str, subj: str, n: int | None) -> DataFrame:
    s = subject(subj)
    daily = counts.daily_counts(listen_events(spark, tables), s, for_ranking=True)
    if n is None:
        ranked = rank_all(daily, ["event_date"], s.key_names)
    else:
        ranked = top_n_within(daily, ["event_date"], s.key_names, n)
    return ranked.select("event_date", *s.key_names, "count", "rank")


def daily_song_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Every song of each day with its rank by plays."""
    return _daily_ranked(spark, tables, "songs", None)


DAILY_SONG_RANKING_SQL = _ranked_sql(_DATE, "event_date", {"song": "song"}, f"{_PLAY} AND song IS NOT NULL", None)


def daily_user_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's identified listeners from most to least active."""
    return _daily_ranked(spark, tables, "users", None)


DAILY_USER_RANKING_SQL = _ranked_sql(_DATE, "event_date", {"userId": "userId"}, _IDENT, None)


def daily_city_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's state tokens ranked by events; events without one are left out."""
    return _daily_ranked(spark, tables, "cities", None)


DAILY_CITY_RANKING_SQL = _ranked_sql(_DATE, "event_date", {"city": _CITY}, f"{_CITY} IS NOT NULL", None)


def daily_top_songs(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The n most played songs of each day."""
    return _daily_ranked(spark, tables, "songs", n)


DAILY_TOP_SONGS_SQL = _ranked_sql(_DATE, "event_date", {"song": "song"}, f"{_PLAY} AND song IS NOT NULL", 10)


def daily_top_cities(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The n state tokens with the most events on each day."""
    return _daily_ranked(spark, tables, "cities", n)


DAILY_TOP_CITIES_SQL = _ranked_sql(_DATE, "event_date", {"city": _CITY}, f"{_CITY} IS NOT NULL", 10)


def daily_top_metros(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The n metro areas, with state token, with the most events on each day."""
    return _daily_ranked(spark, tables, "metros", n)


DAILY_TOP_METROS_SQL = _ranked_sql(_DATE, "event_date", {"metro": _METRO, "state": _CITY}, _HAS_METRO, 10)


def monthly_top_songs(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return monthly_top(listen_events(spark, tables), "songs", n)


MONTHLY_TOP_SONGS_SQL = _ranked_sql(_MONTH, "month_start", {"song": "song"}, f"{_PLAY} AND song IS NOT NULL", 10)


def monthly_top_users(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return monthly_top(listen_events(spark, tables), "users", n)


MONTHLY_TOP_USERS_SQL = _ranked_sql(_MONTH, "month_start", {"userId": "userId"}, _IDENT, 5)


def monthly_top_cities(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return monthly_top(listen_events(spark, tables), "cities", n)


MONTHLY_TOP_CITIES_SQL = _ranked_sql(_MONTH, "month_start", {"city": _CITY}, f"{_CITY} IS NOT NULL", 10)


def monthly_top_metros(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return monthly_top(listen_events(spark, tables), "metros", n)


MONTHLY_TOP_METROS_SQL = _ranked_sql(_MONTH, "month_start", {"metro": _METRO, "state": _CITY}, _HAS_METRO, 10)


# ------------------------------------------------------------------ trends

def _trend_sql(key_sql: dict[str, str], where: str, n: int = 5) -> str:
    keys = ", ".join(f"{expr} AS {name}" for name, expr in key_sql.items())
    names = ", ".join(key_sql)
    order = ", ".join(f"{k} ASC" for k in key_sql)
    join = " AND ".join(f"d.{k} = cal.{k}" for k in key_sql)
    return f"""
WITH d AS (
  SELECT {_DATE} AS event_date, {keys}, count(*) AS count
  FROM listen_events WHERE {where} AND {_DATED}
  GROUP BY ALL
), m AS (
  SELECT date_trunc('month', event_date)::DATE AS month_start, {names}, sum(count) AS count
  FROM d GROUP BY ALL
), l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY count DESC, {order}) AS rank FROM m
  ) WHERE rank <= {n}
), cal AS (
  SELECT l.*, unnest(generate_series(l.month_start, last_day(l.month_start), INTERVAL 1 DAY))::DATE AS event_date
  FROM l
)
SELECT cal.event_date, {", ".join(f"cal.{k}" for k in key_sql)}, cal.rank,
       coalesce(d.count, 0) AS count
FROM cal LEFT JOIN d ON d.event_date = cal.event_date AND {join}
"""


def top_song_trend(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return top_trend(listen_events(spark, tables), "songs", n)


TOP_SONG_TREND_SQL = _trend_sql({"song": "song"}, f"{_PLAY} AND song IS NOT NULL")


def top_user_trend(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return top_trend(listen_events(spark, tables), "users", n)


TOP_USER_TREND_SQL = _trend_sql({"userId": "userId"}, _IDENT)


def top_city_trend(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return top_trend(listen_events(spark, tables), "cities", n)


TOP_CITY_TREND_SQL = _trend_sql({"city": _CITY}, f"{_CITY} IS NOT NULL")


def top_metro_trend(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return top_trend(listen_events(spark, tables), "metros", n)


TOP_METRO_TREND_SQL = _trend_sql({"metro": _METRO, "state": _CITY}, _HAS_METRO)


# ------------------------------------------------------- catalogue and reach

def song_play_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return catalogue.song_play_statistics(listen_events(spark, tables), songs(spark, tables))


SONG_PLAY_STATISTICS_SQL = f"""
WITH p AS (
  SELECT song, artist, count(*) AS plays,
         count(DISTINCT CASE WHEN {_IDENT} THEN userId END) AS listeners
  FROM listen_events WHERE {_PLAY} GROUP BY ALL
), c AS (
  SELECT title, artist_name, count(DISTINCT song_id) AS matches,
         min(song_id) AS song_id, min(duration) AS duration, min(year) AS year
  FROM songs GROUP BY ALL
)
SELECT p.song, p.artist, p.plays, p.listeners, coalesce(c.matches, 0) AS matches,
       CASE WHEN c.matches = 1 THEN c.song_id END AS song_id,
       CASE WHEN c.matches = 1 THEN c.duration END AS duration,
       CASE WHEN c.matches = 1 THEN c.year END AS year
FROM p LEFT JOIN c ON p.song = c.title AND p.artist = c.artist_name
"""


def unmatched_song_plays(spark: SparkSession, tables: str) -> DataFrame:
    return catalogue.unmatched_song_plays(listen_events(spark, tables), songs(spark, tables))


UNMATCHED_SONG_PLAYS_SQL = f"""
SELECT song, artist, count(*) AS plays
FROM listen_events e
WHERE {_PLAY} AND NOT EXISTS (
  SELECT 1 FROM songs s WHERE s.title = e.song AND s.artist_name = e.artist
)
GROUP BY ALL
"""


def daily_song_listeners_approx(spark: SparkSession, tables: str) -> DataFrame:
    return reach.daily_song_listeners_approx(listen_events(spark, tables))


def monthly_city_listeners_approx(spark: SparkSession, tables: str) -> DataFrame:
    return reach.monthly_city_listeners_approx(listen_events(spark, tables))


# Exact distinct counts; the estimates are compared to these within their error bound.
DAILY_SONG_LISTENERS_EXACT_SQL = f"""
SELECT {_DATE} AS event_date, song, count(DISTINCT userId) AS listeners
FROM listen_events WHERE {_PLAY} AND song IS NOT NULL AND {_IDENT} AND {_DATED}
GROUP BY ALL
"""

MONTHLY_CITY_LISTENERS_EXACT_SQL = f"""
SELECT {_MONTH} AS month_start, {_CITY} AS city, count(DISTINCT userId) AS listeners
FROM listen_events WHERE {_IDENT} AND {_CITY} IS NOT NULL AND {_DATED}
GROUP BY ALL
"""


# ------------------------------------------------------------- log lines

def read_song_catalogue_table(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue table, one row per song_id."""
    return catalogue.catalogue_entries(songs(spark, tables))


READ_SONG_CATALOGUE_SQL = "SELECT DISTINCT ON (song_id) * FROM songs"


def event_time(spark: SparkSession, tables: str, unit: str = "ms") -> DataFrame:
    """(file_path, line_number, time) for good log lines: ts as a timestamp."""
    events, _ = log_files.read_events_json(log_lines(spark, tables))
    return with_event_time(events, "ts", unit, "time").select("file_path", "line_number", "time")



# ------------------------------------------------------- log lines and wire

def _good_line_sql() -> str:
    """SQL predicate: the line is one JSON object with correctly typed fields.

    The JSON is only inspected once it is known valid; a trailing comma,
    which the SQL engine's parser tolerates, is not valid JSON.
    """
    j = "(CASE WHEN json_valid(value) AND NOT regexp_matches(value, ',\\s*[}\\]]') THEN value END)"
    checks = []
    for n, k in EVENT_FIELDS:
        t = f"coalesce(json_type({j}, '$.{n}'), 'NULL')"
        if k == "string":
            checks.append(f"{t} IN ('NULL', 'VARCHAR')")
        elif k == "bigint":
            checks.append(
                f"({t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({j} ->> '$.{n}' AS BIGINT) IS NOT NULL))"
            )
        else:
            checks.append(f"{t} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')")
    return f"coalesce(json_type({j}) = 'OBJECT', false) AND " + " AND ".join(checks)


def _json_field_sql(name: str, kind: str) -> str:
    text = f"(value ->> '$.{name}')"
    return text if kind == "string" else f"CAST({text} AS {kind.upper()})"


_GOOD_LINES = f"(SELECT * FROM log_lines WHERE {_good_line_sql()})"
# Epoch milliseconds as a TIMESTAMPTZ (an instant, like Spark's timestamp), NULL outside years 1 to 9999.
_TS_SQL = (
    "CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 "
    "THEN to_timestamp(0) + to_microseconds({ms} * 1000) END"
)
# Zero-padded UTC date strings of a TIMESTAMPTZ column, whatever the session time zone.
_UTC = "timezone('UTC', {ts})"
_PARTS_SQL = (
    "lpad(CAST(year(" + _UTC + ") AS VARCHAR), 4, '0') AS year, "
    "lpad(CAST(month(" + _UTC + ") AS VARCHAR), 2, '0') AS month, "
    "lpad(CAST(day(" + _UTC + ") AS VARCHAR), 2, '0') AS day"
)
_DEFAULTED_SQL = ", ".join(
    f"coalesce({_json_field_sql(n, k)}, {dict(string=repr(''), bigint='-1', double='-1.0')[k]}) AS {n}"
    for n, k in EVENT_FIELDS
)


def fill_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Good log lines with absent values replaced by '' or -1."""
    return log_files.fill_defaults(log_lines(spark, tables))


FILL_DEFAULTS_SQL = f"SELECT file_path, line_number, {_DEFAULTED_SQL} FROM {_GOOD_LINES}"


def _encoded_sql() -> str:
    parts = []
    for n, k in EVENT_FIELDS:
        if k == "string":
            parts.append(f"regexp_replace({n}, '[\\t\\r\\n]', ' ', 'g')")
        elif n == "registration":
            parts.append(f"CAST(CAST(trunc({n}) AS BIGINT) AS VARCHAR)")
        else:
            parts.append(f"CAST({n} AS VARCHAR)")
    return "concat_ws(chr(9), " + ", ".join(parts) + ")"


def encode_wire(spark: SparkSession, tables: str) -> DataFrame:
    """(file_path, line_number, value): good lines as TAB-joined wire records."""
    return wire.wire_values(log_lines(spark, tables))


ENCODE_WIRE_SQL = f"""
SELECT file_path, line_number, {_encoded_sql()} AS value
FROM (SELECT file_path, line_number, {_DEFAULTED_SQL} FROM {_GOOD_LINES})
"""


def date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """(file_path, line_number, ts, year, month, day) for good lines, UTC."""
    return wire.date_parts(log_lines(spark, tables))


DATE_PARTS_SQL = f"""
WITH d AS (
  SELECT file_path, line_number,
         {_TS_SQL.format(ms="coalesce(CAST(value ->> '$.ts' AS BIGINT), -1)")} AS ts
  FROM {_GOOD_LINES}
)
SELECT file_path, line_number, ts, {_PARTS_SQL.format(ts="ts")}
FROM d
"""

EVENT_TIME_SQL = f"""
SELECT file_path, line_number, {_TS_SQL.format(ms="CAST(value ->> '$.ts' AS BIGINT)")} AS time
FROM {_GOOD_LINES}
"""


def json_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Log lines that cannot be read as an event, with file and line number."""
    return log_files.json_line_rejects(log_lines(spark, tables))


JSON_LINE_REJECTS_SQL = f"SELECT file_path, line_number, value FROM log_lines WHERE NOT coalesce({_good_line_sql()}, false)"


def read_events_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """(field, data_type) found by reading the JSON objects with inference."""
    return log_files.inferred_field_types(log_lines(spark, tables))


READ_EVENTS_INFERRED_SQL = """
WITH o AS (
  SELECT CASE WHEN json_valid(value) AND NOT regexp_matches(value, ',\\s*[}\\]]') THEN value END AS j
  FROM log_lines
), kv AS (
  SELECT unnest(json_keys(j)) AS field, j FROM o WHERE json_type(j) = 'OBJECT'
), t AS (
  SELECT field, json_type(j, '$."' || field || '"') AS t, j ->> ('$."' || field || '"') AS txt FROM kv
)
SELECT field, CASE
  WHEN bool_or(t IN ('VARCHAR', 'ARRAY', 'OBJECT'))
    OR (bool_or(t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AND bool_or(t = 'BOOLEAN')) THEN 'string'
  WHEN bool_or(t IN ('DOUBLE', 'HUGEINT') OR (t = 'UBIGINT' AND TRY_CAST(txt AS BIGINT) IS NULL)) THEN 'double'
  WHEN bool_or(t IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
  WHEN bool_or(t = 'BOOLEAN') THEN 'boolean'
  ELSE 'string' END AS data_type
FROM t GROUP BY field
"""


def _decoded_sql(keep: str, source: str = "topic_records", text: str = "decode(value)") -> str:
    """SQL decoding wire text into the 18 typed columns, from `source`."""
    cols = []
    for i, (n, k) in enumerate(EVENT_FIELDS):
        f = f"string_split({text}, chr(9))[{i + 1}]"
        if n == "ts":
            ms = f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"
            cols.append(f"{_TS_SQL.format(ms=ms)} AS ts")
        elif k == "bigint":
            cols.append(f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END AS {n}")
        elif k == "double":
            cols.append(
                f"CASE WHEN regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?') "
                f"THEN TRY_CAST({f} AS DOUBLE) END AS {n}"
            )
        else:
            cols.append(f"{f} AS {n}")
    return f"SELECT {keep}{', '.join(cols)} FROM {source}"


def decode_wire(spark: SparkSession, tables: str) -> DataFrame:
    """(partition, offset, 18 typed columns) for every topic record."""
    decoded = wire.decode_records(topic_records(spark, tables), keep=("partition", "offset"))
    return decoded.select("partition", "offset", *FIELD_NAMES)


DECODE_WIRE_SQL = _decoded_sql("partition, \"offset\", ")


def _stored_from_decoded_sql(inner: str) -> str:
    return f"""
SELECT {", ".join(FIELD_NAMES)}, {_PARTS_SQL.format(ts="ts")}
FROM ({inner})
"""


def wire_record_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """(partition, offset, reason) for topic records that do not decode cleanly.

    The bad records are written, with topic, partition and offset, to a
    quarantine folder; the result is read back from it.
    """
    out = work_dir(spark, "wire-quarantine")
    write_quarantine(wire.quarantined_records(topic_records(spark, tables)), out)
    return spark.read.parquet(out).select("partition", "offset", "reason")


def _quarantine_sql() -> str:
    parts = "string_split(decode(value), chr(9))"
    int_fields = [i + 1 for i, (_, k) in enumerate(EVENT_FIELDS) if k == "bigint"]
    num_fields = [i + 1 for i, (_, k) in enumerate(EVENT_FIELDS) if k == "double"]
    bad_int = " OR ".join(
        f"NOT coalesce(regexp_full_match({parts}[{i}], '-?[0-9]+') AND TRY_CAST({parts}[{i}] AS BIGINT) IS NOT NULL, false)"
        for i in int_fields
    )
    bad_num = " OR ".join(
        f"NOT coalesce(regexp_full_match({parts}[{i}], '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?'), false)"
        for i in num_fields
    )
    ts = f"TRY_CAST({parts}[16] AS BIGINT)"
    return f"""
SELECT partition, "offset", reason FROM (
  SELECT partition, "offset",
    CASE WHEN value IS NULL OR decode(value) = '' THEN 'empty'
         WHEN len({parts}) <> 18 THEN 'field_count'
         WHEN {bad_int} OR {bad_num} THEN 'bad_number'
         WHEN NOT ({ts} BETWEEN -62135596800000 AND 253402300799999) THEN 'bad_time'
    END AS reason
  FROM topic_records
) WHERE reason IS NOT NULL
"""


WIRE_RECORD_QUARANTINE_SQL = _quarantine_sql()


def topic_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the whole topic in one batch into a new event table, read back."""
    out = work_dir(spark, "backfill")
    jobs.backfill_records(topic_records(spark, tables), out)
    return read_event_table(spark, out)


TOPIC_BACKFILL_SQL = _stored_from_decoded_sql(_decoded_sql(""))


def publish_raw_json(spark: SparkSession, tables: str) -> DataFrame:
    """Send good log lines unchanged to a topic folder in JSON wire format; read back."""
    root = work_dir(spark, "topic-json")
    target = jobs.TopicTarget(folder=f"{root}/topic", wire_format="json")
    jobs.publish_lines(log_lines(spark, tables), target, rejects_path=f"{root}/rejects")
    return target.read_batch(spark).select(F.col("value").cast("string").alias("value"))


PUBLISH_RAW_JSON_SQL = f"SELECT value FROM {_GOOD_LINES}"


# ------------------------------------------------------------------ reports

_REPORT_ROWS_SQL = f"""
SELECT 'songs' AS report, {_DATE} AS event_date, song AS key FROM listen_events WHERE {_PLAY} AND {_DATED}
UNION ALL
SELECT 'users', {_DATE}, userId FROM listen_events WHERE {_IDENT} AND {_DATED}
UNION ALL
SELECT 'cities', {_DATE}, {_CITY} FROM listen_events WHERE {_DATED}
"""


def report_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first twenty rows of each day's song, user and city report."""
    return reports.report_preview(listen_events(spark, tables))


REPORT_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT report, event_date, key, count,
         row_number() OVER (PARTITION BY report, event_date ORDER BY count DESC, key ASC NULLS FIRST) AS rank
  FROM (SELECT report, event_date, key, count(*) AS count FROM ({_REPORT_ROWS_SQL}) GROUP BY ALL)
) WHERE rank <= 20
"""


def daily_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the three daily reports as CSV for all days; read the folder back."""
    out = work_dir(spark, "daily-reports")
    reports.daily_report_job(spark, table_path(tables, "listen_events"), out)
    return reports.read_daily_reports(spark, out)


DAILY_REPORT_JOB_SQL = f"SELECT report, event_date, key, count(*) AS count FROM ({_REPORT_ROWS_SQL}) GROUP BY ALL"


def report_csv_rerun_day(spark: SparkSession, tables: str, rerun_day: str = "2025-02-14") -> DataFrame:
    """Write the song report for all days, rewrite one day, and read the folder back."""
    out = work_dir(spark, "song-report")
    events = listen_events(spark, tables)
    reports.write_song_report(events, out)
    reports.write_song_report(events.filter(period_filter(rerun_day, rerun_day)), out)
    return reports.read_song_report(spark, out)


REPORT_CSV_RERUN_DAY_SQL = DAILY_SONG_PLAYS_SQL


def daily_top_users(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The n most active identified listeners of each day."""
    return _daily_ranked(spark, tables, "users", n)


DAILY_TOP_USERS_SQL = _ranked_sql(_DATE, "event_date", {"userId": "userId"}, _IDENT, 10)


def listener_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each listening session: its span, events, plays, different songs and seconds played."""
    return sessions.listener_sessions(listen_events(spark, tables))


LISTENER_SESSIONS_SQL = """
SELECT userId, sessionId, min(t) AS started, max(t) AS ended, count(*) AS events,
       count(*) FILTER (play) AS plays, count(DISTINCT pair) AS songs,
       coalesce(sum(length) FILTER (play AND length >= 0), 0) AS seconds_played
FROM (
  SELECT userId, sessionId, length, coalesce(page = 'NextSong', false) AS play,
         CASE WHEN page = 'NextSong' THEN {'song': song, 'artist': artist} END AS pair,
         CASE WHEN epoch_ms(ts) <> -1 THEN ts END AS t
  FROM listen_events WHERE userId <> '' AND sessionId IS NOT NULL AND sessionId <> -1
) GROUP BY userId, sessionId
"""


def monthly_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write monthly top lists and leader trends for all subjects; read them back."""
    out = work_dir(spark, "monthly")
    reports.monthly_trend_job(spark, table_path(tables, "listen_events"), out)
    return reports.read_monthly_outputs(spark, out)


def _monthly_job_sql() -> str:
    subjects = [("songs", "song", f"{_PLAY} AND song IS NOT NULL", 10), ("users", "userId", _IDENT, 5),
                ("cities", _CITY, f"{_CITY} IS NOT NULL", 10)]
    parts = []
    for name, key, where, n in subjects:
        top = _ranked_sql(_MONTH, "month_start", {"key": key}, where, n)
        parts.append(f"SELECT 'top' AS kind, '{name}' AS subject, month_start, CAST(NULL AS DATE) AS event_date, "
                     f"key, rank, count FROM ({top})")
        trend = _trend_sql({"key": key}, where)
        parts.append(f"SELECT 'trend', '{name}', CAST(date_trunc('month', event_date) AS DATE), event_date, key, "
                     f"rank, count FROM ({trend})")
    return "\nUNION ALL\n".join(parts)


MONTHLY_TREND_JOB_SQL = _monthly_job_sql()
