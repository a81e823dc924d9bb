"""Intermediate tables in the folder that all executors share, and intermediate columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.session import ensure_checkpoint_dir


def stored(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the session's checkpoint folder.

    Later reads survive lost executors and don't repeat the work.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def unused(frame: DataFrame, name: str) -> str:
    """A column name like this one that the frame doesn't have."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
