"""Structured Streaming jobs: topic and JSON-file ingest, streaming publish, live counts."""
