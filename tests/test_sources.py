"""Catalogue files and period reads on built files (records made up for the test)."""

from __future__ import annotations

import json
import os

from encore.sources.songs import read_song_catalogue, read_song_files

SONG = {"num_songs": 1, "artist_id": "AR0000000000000001", "artist_latitude": None, "artist_longitude": -1.5,
        "artist_location": "", "artist_name": "Band", "song_id": "SO0000000000000001", "title": "Title",
        "duration": 200.5, "year": 0}


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_one_record_per_file_at_any_depth(spark, scratch):
    root = os.path.join(scratch, "song_data")
    write(os.path.join(root, "A", "A", "A", "one.json"), json.dumps(SONG))
    write(os.path.join(root, "A", "B", "two.json"), json.dumps({**SONG, "song_id": "SO2", "title": " T "}))
    write(os.path.join(root, "copy.json"), json.dumps(SONG))
    rows = {r["song_id"]: r for r in read_song_catalogue(spark, root).collect()}
    assert set(rows) == {"SO0000000000000001", "SO2"}
    first = rows["SO0000000000000001"]
    assert first["artist_latitude"] is None and first["artist_location"] == "" and first["year"] == 0
    assert rows["SO2"]["title"] == " T "


def test_pretty_printed_records(spark, scratch):
    root = os.path.join(scratch, "pretty")
    write(os.path.join(root, "x.json"), json.dumps(SONG, indent=2))
    rows = read_song_files(spark, root, multiline=True).collect()
    assert [r["song_id"] for r in rows] == ["SO0000000000000001"]
