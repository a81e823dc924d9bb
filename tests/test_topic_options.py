"""Kafka source options; no broker is needed to check how they are built."""

from __future__ import annotations

import json

from encore.sources.topic import kafka_batch_options, kafka_stream_options


def test_stream_starts_earliest_and_tolerates_expired_offsets():
    opts = kafka_stream_options("b1:9092,b2:9092")
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "listen-events",
                    "startingOffsets": "earliest", "failOnDataLoss": "false", "includeHeaders": "true"}
    assert kafka_stream_options("b:1", starting_offsets="latest", max_offsets_per_trigger=1000)[
        "maxOffsetsPerTrigger"] == "1000"


def test_batch_reads_whole_topic_or_a_range():
    whole = kafka_batch_options("b:1")
    assert (whole["startingOffsets"], whole["endingOffsets"]) == ("earliest", "latest")
    part = kafka_batch_options("b:1", start={1: 10, 0: 5}, end={0: 20, 1: 30})
    assert json.loads(part["startingOffsets"]) == {"listen-events": {"0": 5, "1": 10}}
    assert json.loads(part["endingOffsets"]) == {"listen-events": {"0": 20, "1": 30}}
