"""Rows of sorted partitions, handed out so that no group is cut in two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROWS = 20_000


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = ROWS) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at least `rows` rows (fewer at the end) and where each group in them begins.

    The input must be sorted by the integer column `key`.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        together = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        keys = np.asarray(together.column(key))
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield together.slice(0, last), group_bounds(keys[:last])
        held = [together.slice(last)]
    if held:
        together = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        yield together, group_bounds(np.asarray(together.column(key)))


def group_bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
