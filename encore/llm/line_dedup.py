"""Lines that many documents repeat, found with two Bloom filters.

A first pass over the texts notes each long line in a filter of lines seen
once and, at the second sight, in a filter of lines seen twice.  Tasks fill
filters of their own, which are merged piece by piece: a line that two tasks
saw once was seen twice.  A second pass sends only lines in the second filter
through a shuffle, where exact counts confirm them and the last document that
holds one is chosen to keep it.

The filters grow with the text, up to the size that every task can be sent.
Lines that get through although they appear once are weeded out by counting, so
results are exact at any size; beyond that limit more of them get through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.storage import stored, unused

BITS_A_LINE = 8
PIECE_BITS = 1 << 22
MOST_BITS = 1 << 30  # 128 MB
HELD = 1 << 20
PROBES = 3
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str, shortest: int) -> bytes | None:
    """What makes two lines equal: outer blanks and the case of A-Z don't count.  None: too short."""
    line = line.strip(BLANKS)
    return line.encode("utf-8", "surrogatepass").lower() if len(line) >= shortest else None


def _digests(text: str | None, shortest: int) -> list[bytes | None]:
    return [key and xxhash.xxh3_128_digest(key) for key in (line_key(x, shortest) for x in (text or "").split("\n"))]


def filter_bits(n_chars: int, shortest: int) -> int:
    """The size of the filters for texts of so many characters, which can't have more long lines than fit in them."""
    lines = n_chars // (shortest + 1) + 1
    return min(max(PIECE_BITS, 1 << (BITS_A_LINE * lines - 1).bit_length()), MOST_BITS)


def _places(digests: np.ndarray, bits: int) -> np.ndarray:
    """Where each digest (two 64-bit halves) sets its bits."""
    return np.array([(digests[:, 0] + np.uint64(k) * digests[:, 1]) % np.uint64(bits) for k in range(PROBES)], np.int64)


def _sightings(digests: list[bytes], bits: int) -> pa.RecordBatch:
    """The bits of lines seen once and of those seen twice among these, piece by piece."""
    unique, seen = np.unique(np.frombuffer(b"".join(digests), "V16"), return_counts=True)
    at = _places(unique.view(np.uint64).reshape(-1, 2), bits)
    columns, pieces = [], np.arange(bits // PIECE_BITS + 1)
    for places in (np.unique(at), np.unique(at[:, seen > 1])):
        cuts = np.searchsorted(places, pieces * PIECE_BITS)
        offsets = (places % PIECE_BITS).astype(np.uint32)
        columns.append([zlib.compress(np.diff(offsets[i:j], prepend=np.uint32(0)).tobytes(), 1) for i, j in zip(cuts, cuts[1:])])
    return pa.record_batch({"piece": pa.array(pieces[:-1], pa.int32()), "once": pa.array(columns[0]), "twice": pa.array(columns[1])})


def _note_lines(shortest: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for text in batch.column("text"):
                held += {*_digests(text.as_py(), shortest)} - {None}
                if len(held) > HELD:
                    yield _sightings(held, bits)
                    held = []
        if held:
            yield _sightings(held, bits)

    return run


def _merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece of the filter of lines seen twice; a bit that two tasks saw once was seen twice."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece, *filters in zip(*(c.to_pylist() for c in batch.columns)):
            once, twice = (np.cumsum(np.frombuffer(zlib.decompress(x), np.uint32), dtype=np.uint32) for x in filters)
            seen, again = merged.setdefault(piece, (np.zeros(PIECE_BITS, bool), np.zeros(PIECE_BITS, bool)))
            again[once[seen[once]]] = True
            again[twice] = True
            seen[once] = True
    yield pa.record_batch({
        "piece": pa.array(merged, pa.int32()),
        "twice": pa.array([np.packbits(again).tobytes() for _, again in merged.values()], pa.binary()),
    })


def _suspects(shortest: int, twice: Broadcast[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.frombuffer(twice.value, np.uint8)
        for batch in batches:
            ids, digests = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = {*_digests(text.as_py(), shortest)} - {None}
                ids += [doc_id] * len(own)
                digests += own
            if digests:
                at = _places(np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2), 8 * len(seen))
                again = np.flatnonzero(((seen[at >> 3] >> (7 - (at & 7))) & 1).all(axis=0))
                yield pa.record_batch({
                    "doc_id": pa.array([ids[i] for i in again], pa.int64()),
                    "line": pa.array([digests[i] for i in again], pa.binary()),
                })

    return run


def suspected_lines(documents: DataFrame, shortest: int) -> DataFrame:
    """`doc_id` and `line`: the digests of all long lines that two documents or more hold, and of a few others."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    bits = filter_bits(texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0, shortest)
    pieces = bits // PIECE_BITS
    merged = (texts.select("text").mapInArrow(_note_lines(shortest, bits), "piece int, once binary, twice binary")
              .repartition(pieces, "piece").mapInArrow(_merge_pieces, "piece int, twice binary").collect())
    found = {r.piece: bytes(r.twice) for r in merged}
    twice = documents.sparkSession.sparkContext.broadcast(b"".join(found.get(k, bytes(PIECE_BITS // 8)) for k in range(pieces)))
    return texts.mapInArrow(_suspects(shortest, twice), "doc_id long, line binary")


def repeated_lines(documents: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """`doc_id` and `lines`: digests of the lines that the document has to lose."""
    suspects = stored(suspected_lines(documents, shortest).distinct())
    # Stored, so that the join deals both sides out anew and can split a line that very many documents hold.
    repeated = stored(suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                      .where(F.col("n") >= fewest).select("line", "keeper"))
    return (suspects.join(repeated, "line").where("doc_id <> keeper")
            .groupBy("doc_id").agg(F.collect_list("line").alias("lines")))


def _drop_lines(shortest: int, marked: str, made: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, lines in zip(batch.column("text"), batch.column(marked)):
                text, lines = text.as_py(), {*(lines.as_py() or ())}
                n_lines.append((text or "").count("\n") + 1)
                dropped = 0
                if lines:
                    kept = [x for x, d in zip(text.split("\n"), _digests(text, shortest)) if d not in lines]
                    dropped, text = n_lines[-1] - len(kept), "\n".join(kept)
                texts.append(text)
                n_dropped.append(dropped)
            results = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                       "n_dropped": pa.array(n_dropped, pa.int64())}
            rest = [c for c in batch.schema.names if c not in (marked, *made)]
            yield pa.record_batch({**{c: batch.column(c) for c in rest}, **{c: results[c] for c in made}})

    return run


def drop_repeated_lines(documents: DataFrame, shortest: int = 40, fewest: int = 5, counts: bool = True) -> DataFrame:
    """The documents without lines of `shortest` characters or more that `fewest` or more documents hold.

    The largest doc_id that holds such a line keeps it, everywhere it has it.
    Columns stay, with `text` renewed.  With `counts`, n_lines (before dropping)
    and n_dropped are added, or replaced.  Rows with the same doc_id count as one
    document.  A document without a doc_id keeps its lines and counts for none;
    a null text stays null and is one empty line.
    """
    made = ("text", "n_lines", "n_dropped") if counts else ("text",)
    of_document, marked = unused(documents, "of_document"), unused(documents, "lines")
    lines = repeated_lines(documents, shortest, fewest).withColumnsRenamed({"doc_id": of_document, "lines": marked})
    rest = [f for f in documents.schema.fields if f.name not in made]
    schema = T.StructType([*rest, *[
        T.StructField(c, T.StringType() if c == "text" else T.LongType()) for c in made]])
    return (documents.select(*[F.col(f"`{f.name}`") for f in rest], "text")
            .join(lines, F.col("doc_id") == F.col(of_document), "left")
            .drop(of_document).mapInArrow(_drop_lines(shortest, marked, made), schema))
