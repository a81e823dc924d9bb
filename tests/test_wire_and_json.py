"""JSON line checks, defaults, wire encoding and decoding, on built lines.

All lines, names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from encore.plans import wire
from encore.schema import FIELD_NAMES, TOPIC_RECORD_SCHEMA
from encore.sources import log_files

GOOD = {
    "artist": "Zoë \"Q\"", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 3,
    "lastName": "", "length": 123.45678, "level": "paid", "location": "Oak, CA", "method": "PUT",
    "page": "NextSong", "registration": 1700000000123.0, "sessionId": 9, "song": "Tab\there\r\nx",
    "status": 200, "ts": 1735689600000, "userAgent": "\"Mozilla/5.0 (X; Y)\"", "userId": "42",
}


def lines_df(spark, texts):
    rows = [("f.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_number bigint, value string")


def test_good_and_rejected_lines(spark):
    texts = [
        json.dumps(GOOD),
        "{}",
        '{"extra": [1, 2], "page": "Home"}',
        "not json",
        "",
        "null",
        "[1, 2]",
        '{"status": "200"}',
        '{"ts": 1.5}',
        '{"ts": 99999999999999999999}',
        '{"artist": 5}',
        '{"length": "x"}',
        '{"registration": 1700000000123}',
        '{"page": "NextSong",}',
        '{"artist": null, "ts": null}',
        '{"a": 1} trailing',
    ]
    rejects = {r["line_number"] for r in log_files.json_line_rejects(lines_df(spark, texts)).collect()}
    assert rejects == {4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 16}


def test_defaults_and_encoding(spark):
    df = lines_df(spark, [json.dumps(GOOD), "{}", '{"registration": 1700000000123}'])
    filled = {r["line_number"]: r for r in log_files.fill_defaults(df).collect()}
    empty = filled[2]
    assert [empty[n] for n in FIELD_NAMES] == [
        "", "", "", "", -1, "", -1.0, "", "", "", "", -1.0, -1, "", -1, -1, "", ""]
    values = {r["line_number"]: r["value"] for r in wire.wire_values(df).collect()}
    fields = values[1].split("\t")
    assert len(fields) == 18
    assert fields[0] == 'Zoë "Q"'
    assert fields[13] == "Tab here  x"
    assert fields[11] == "1700000000123"
    assert float(fields[6]) == 123.45678
    assert values[3].split("\t")[11] == "1700000000123"
    assert all(len(v.split("\t")) == 18 for v in values.values())


def test_decode_inverts_encode(spark):
    df = lines_df(spark, [json.dumps(GOOD), "{}", json.dumps({**GOOD, "lastName": None, "userId": ""})])
    values = wire.wire_values(df)
    decoded = wire.decode_records(values, keep=("line_number",))
    expected = wire.stored_from_defaulted(wire.defaulted_events(df).withColumn(
        "song", F.regexp_replace("song", r"[\t\r\n]", " ")))
    got = sorted(tuple(r) for r in decoded.drop("line_number").collect())
    want = sorted(tuple(r) for r in expected.drop("file_path", "line_number").collect())
    assert got == want


def records_df(spark, values):
    now = dt.datetime(2025, 1, 1)
    rows = [(None, None if v is None else v.encode("utf-8"), "listen-events", 0, i, now, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_decode_tolerates_short_long_and_bad_records(spark):
    full = ["a", "Logged In", "F", "M", "1", "L", "2.5", "free", "Oak, CA", "PUT", "NextSong", "17", "3",
            "S", "200", "1735689600000", "ua", "9"]
    values = [
        "\t".join(full),
        "a\tb\tc",
        "\t".join(full + ["extra"]),
        "\t".join(full[:4] + ["x"] + full[5:]),
        "\t".join(full[:15] + ["-1"] + full[16:]),
        "\t".join(full[:15] + ["999999999999999999"] + full[16:]),
        None,
        "",
    ]
    rows = {r["offset"]: r for r in wire.decode_records(records_df(spark, values), keep=("offset",)).collect()}
    assert rows[0]["itemInSession"] == 1 and rows[0]["year"] == "2025" and rows[0]["day"] == "01"
    assert rows[1]["auth"] == "b" and rows[1]["itemInSession"] is None and rows[1]["userId"] is None
    assert rows[2]["userId"] == "9"
    assert rows[3]["itemInSession"] is None and rows[3]["length"] == 2.5
    assert rows[4]["ts"] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000) and rows[4]["year"] == "1969"
    assert rows[5]["ts"] is None and rows[5]["year"] is None
    assert all(rows[6][n] is None for n in FIELD_NAMES)
    assert rows[7]["artist"] == "" and rows[7]["auth"] is None
    reasons = {r["offset"]: r["reason"] for r in wire.quarantined_records(records_df(spark, values)).collect()}
    assert reasons == {1: "field_count", 2: "field_count", 3: "bad_number", 5: "bad_time", 6: "empty", 7: "empty"}


def test_inferred_types(spark):
    texts = ['{"a": 1, "b": 1.5, "c": true, "d": "x", "e": null, "f": {"k": 1}}',
             '{"a": 2, "b": 2, "c": false, "d": 3, "e": null, "g": 99999999999999999999}',
             "not json", "[1]"]
    got = dict(log_files.inferred_field_types(lines_df(spark, texts)).collect())
    assert got == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "e": "string",
                   "f": "string", "g": "double"}


def test_line_numbers_across_file_splits(spark, scratch):
    """Line numbers stay right when one file is read by several tasks."""
    root = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(root, "c0", "2025"))
    with open(os.path.join(root, "c0", "2025", "big.json"), "w") as f:
        for i in range(1, 3001):
            f.write(json.dumps({"itemInSession": i, "page": "p" * (i % 50)}) + "\n")
    with open(os.path.join(root, "small.json"), "w") as f:
        f.write('{"itemInSession": 1}\n\nbroken\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = log_files.read_log_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = [r for r in lines if r["file_path"] == "c0/2025/big.json"]
    assert len(big) == 3000
    assert all(json.loads(r["value"])["itemInSession"] == r["line_number"] for r in big)
    small = sorted((r["line_number"], r["value"]) for r in lines if r["file_path"] == "small.json")
    assert small == [(1, '{"itemInSession": 1}'), (2, ""), (3, "broken")]


def test_rejects_keep_line_numbers_across_splits(spark, scratch):
    """Only rejects are joined to the split counts, and their numbers stay right."""
    from encore.plans.jobs import numbered_rejects
    from encore.sources.log_files import read_raw_lines

    root = os.path.join(scratch, "logs")
    os.makedirs(root)
    with open(os.path.join(root, "day.json"), "w") as f:
        for i in range(1, 2001):
            f.write(("broken line\n" if i % 500 == 0 else json.dumps({"itemInSession": i}) + "\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = sorted((r["file_path"], r["line_number"], r["value"])
                     for r in numbered_rejects(spark, read_raw_lines(spark, root), root).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [("day.json", n, "broken line") for n in (500, 1000, 1500, 2000)]


def test_batch_ingest_reads_the_files_once(spark, scratch, monkeypatch):
    """Table and quarantine come from one read, also when a log file changes in between."""
    from encore.plans import jobs
    from encore.sources.event_table import read_event_table

    lines = ["{}"] * 25_000
    rejects = {1: "broken", 12_000: "", 24_999: "broken", 25_000: '{"status": "200"}'}  # made-up lines
    for number, text in rejects.items():
        lines[number - 1] = text
    os.makedirs(f"{scratch}/logs")
    log = f"{scratch}/logs/day.json"

    def put(text):
        with open(log, "w") as f:
            f.write(text)

    def write_then_change(events, path, write=jobs.write_event_table):
        write(events, path)
        put("new\nlines\n")

    put("\n".join(lines) + "\n")
    monkeypatch.setattr(jobs, "write_event_table", write_then_change)
    jobs.ingest_json_batch(spark, f"{scratch}/logs", f"{scratch}/table", f"{scratch}/quarantine")
    assert read_event_table(spark, f"{scratch}/table").count() == len(lines) - len(rejects)
    found = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert sorted((r.file_path, r.line_number, r.value) for r in found) == [("day.json", n, v) for n, v in rejects.items()]


def test_spark_inference_over_files(spark, scratch):
    from encore.sources.log_files import read_json_inferred

    root = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(root, "a", "b"))
    with open(os.path.join(root, "a", "b", "x.json"), "w") as f:
        f.write('{"ts": 1, "song": "S", "length": 1.5}\n{"ts": 2, "registration": 1700000000000.0}\nbad\n')
    df = read_json_inferred(spark, root)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["ts"] == "bigint" and types["song"] == "string" and types["length"] == "double"
    assert "_corrupt_record" in types


def test_inferred_types_match_plain_sql(spark):
    import duckdb

    from encore.plans.table_jobs import READ_EVENTS_INFERRED_SQL

    texts = ['{"a": 1, "b": 1.5, "c": true, "d": "x", "e": null, "f": {"k": 1}}',
             '{"a": 2, "b": 2, "c": false, "d": 3, "e": null, "g": 99999999999999999999, "h": [1]}',
             '{"i": 1, "j": true}', '{"i": 2.5, "j": 1}', "not json", "[1]", '{"k": 1,}']
    got = sorted(map(tuple, log_files.inferred_field_types(lines_df(spark, texts)).collect()))
    con = duckdb.connect()
    con.execute("CREATE TABLE log_lines (file_path VARCHAR, line_number BIGINT, value VARCHAR)")
    con.executemany("INSERT INTO log_lines VALUES (?, ?, ?)", [("f.json", i + 1, t) for i, t in enumerate(texts)])
    want = sorted(con.sql(READ_EVENTS_INFERRED_SQL).fetchall())
    assert got == want
    assert dict(got)["j"] == "string" and dict(got)["i"] == "double" and "k" not in dict(got)
