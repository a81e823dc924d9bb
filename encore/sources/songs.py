"""The song catalogue: one JSON record per song, in files under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.catalogue import catalogue_entries
from encore.schema import SONG_SCHEMA


def read_song_files(spark: SparkSession, root: str, multiline: bool = False) -> DataFrame:
    """Every catalogue record under root, at any depth, with the declared schema.

    Set `multiline` when a file holds one pretty-printed record rather than
    one record per line.
    """
    return (
        spark.read.schema(SONG_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE")
        .json(root)
    )


def read_song_catalogue(spark: SparkSession, root: str, multiline: bool = False) -> DataFrame:
    """One row per song_id; records repeated with one song_id are identical.

    Lines that are no record, and so have no song_id, are left out;
    `read_song_files` shows them.
    """
    return catalogue_entries(read_song_files(spark, root, multiline).filter("song_id IS NOT NULL"))
