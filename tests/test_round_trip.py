"""Decoding an encoded event returns the defaulted event, for generated events.

Events are generated (made up) with text that holds TAB, CR, LF, quotes and
non-ASCII letters, absent fields, and extreme numbers.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.plans import wire
from encore.schema import EVENT_FIELDS

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12),
                 st.sampled_from(["a\tb", "x\r\ny", '"quoted"', "Zoë ☃", "", " padded "]))
INTEGER = st.one_of(st.none(), st.integers(min_value=-2**63, max_value=2**63 - 1), st.sampled_from([-1, 0]))
NUMBER = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15),
                   st.integers(min_value=-10**12, max_value=10**12))
TS = st.one_of(st.none(), st.integers(min_value=-62104060800000, max_value=253402214400000),
               st.sampled_from([-1, 0, 86399999, 86400000, 2**62]))


def event_strategy():
    fields = {}
    for name, kind in EVENT_FIELDS:
        fields[name] = TS if name == "ts" else {"string": TEXT, "bigint": INTEGER, "double": NUMBER}[kind]
    return st.fixed_dictionaries({}, optional=fields)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(event_strategy(), min_size=1, max_size=60))
def test_decode_of_encode_is_the_defaulted_event(spark, events):
    lines = spark.createDataFrame([("g", i, json.dumps(e)) for i, e in enumerate(events)],
                                  "file_path string, line_number bigint, value string")
    defaulted = wire.defaulted_events(lines)
    # Text loses TAB, CR and LF to spaces on the wire; registration loses its fraction.
    expected = defaulted.select(
        "line_number",
        *[F.regexp_replace(n, r"[\t\r\n]", " ").alias(n) if k == "string" else
          (F.when(F.col(n).try_cast("bigint").isNotNull(), F.col(n).try_cast("bigint").cast("double"))
           .otherwise(F.col(n)).alias(n) if n == "registration" else F.col(n))
          for n, k in EVENT_FIELDS],
    )
    expected = wire.stored_from_defaulted(expected.withColumnRenamed("line_number", "_line")).withColumn(
        "line_number", F.lit(None))
    values = wire.wire_values(lines)
    assert all(len(r["value"].split("\t")) == 18 for r in values.collect())
    decoded = wire.decode_records(values.withColumnRenamed("line_number", "_keep"), keep=("_keep",))
    got = sorted(tuple(r) for r in decoded.drop("_keep").collect())
    want = sorted(tuple(r) for r in expected.select(*decoded.drop("_keep").columns).collect())
    assert len(got) == len(events)
    assert got == want
