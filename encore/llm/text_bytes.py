"""Words and word runs of many texts at once, as hashes, from their UTF-8 bytes.

Tasks get their texts as Arrow columns.  These functions work on the bytes of
a whole column with numpy, without a Python object for each text or word.

A word is a run of digits, ASCII letters (lower-cased) and non-ASCII
characters; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 20

# For each byte: its lower-case form if it belongs to words, else 0.
WORD_BYTE = np.array(
    [b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)],
    np.uint8,
)
BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices of about a megabyte of text, so that work arrays stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(column))
        cuts = np.unique(np.searchsorted(bounds[:-1], np.arange(0, bounds[-1] + 1, PART_BYTES)))
        for first, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            if end > first:
                yield batch.slice(first, end - first)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a splitmix step)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUE = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE modulo 2**64 and their inverses, at least n of each."""
    size = 1 << max(n, PART_BYTES).bit_length()
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64), dtype=np.uint64)])
            for b in (BASE, pow(BASE, -1, 1 << 64)))
    return _powers[size]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and for each text the index of its first word (and an end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lower = WORD_BYTE[data]
    inside = lower != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[lower] * power[:len(data)], out=sums[1:])
    return scramble((sums[last + 1] - sums[first]) * inverse[first]), np.searchsorted(first, bounds)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `size` words, and the index of each text's first run.

    A text of fewer words, but at least one, has a single run of all of them.
    """
    n_words = np.diff(first)
    runs = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    out = np.zeros(len(at), np.uint64)
    short = bool((runs > n_words - size + 1)[n_words > 0].any())
    end = np.repeat(first[1:], runs) if short else None
    for k in range(size):
        word = words[np.minimum(at + k, len(words) - 1)] if short else words[at + k]
        if short:
            word = np.where(at + k < end, word, np.uint64(0))
        out = out * np.uint64(BASE) + word
    return scramble(out), bounds
