"""The same results with ANSI mode on and off: no cast or index may raise.

Locations and records are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from encore.operators.events import with_city
from encore.plans import wire
from encore.schema import TOPIC_RECORD_SCHEMA
from encore.sources import log_files
from tests.rows import event, events_df

ODD_RECORDS = ["a\tb", "\t".join(["x"] * 19), "\t".join(["1"] * 15 + ["99999999999999999999"] + ["u", "9"]),
               "\t".join(["1"] * 4 + ["1.5"] + ["1"] * 13), None, ""]
ODD_LINES = ['{"ts": 1e30}', '{"status": "200"}', "not json", '{"registration": 1.7e300}', "{}", ""]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_odd_inputs_never_raise(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cities = [r["city"] for r in with_city(events_df(spark, [event(location=x) for x in
                                                                  ["Northfield", "", None, "a, b"]])).collect()]
        assert cities == [None, None, None, "b"]
        now = dt.datetime(2025, 1, 1)
        recs = spark.createDataFrame([(None, None if v is None else v.encode(), "t", 0, i, now, 0)
                                      for i, v in enumerate(ODD_RECORDS)], TOPIC_RECORD_SCHEMA)
        decoded = wire.decode_records(recs, keep=("offset",)).collect()
        assert len(decoded) == len(ODD_RECORDS)
        assert {r["offset"]: r["itemInSession"] for r in decoded}[3] is None
        lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(ODD_LINES)],
                                      "file_path string, line_number bigint, value string")
        encoded = {r["line_number"]: r["value"] for r in wire.wire_values(lines).collect()}
        assert sorted(encoded) == [3, 4]
        assert encoded[3].split("\t")[11] == "17" + "0" * 299
        rejects = {r["line_number"] for r in log_files.json_line_rejects(lines).collect()}
        assert rejects == {0, 1, 2, 5}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
