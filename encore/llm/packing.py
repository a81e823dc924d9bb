"""Packing tokenised documents into training sequences of a fixed length.

Documents become token ids, and those too long for a sequence are cut.  The
pieces then go through online best-fit packing: a piece goes into the open
sequence with the least free space that still holds it.  A bit for each
amount of free space says whether such a sequence is open, so that finding it
takes one look at the lowest bit.  The number of open sequences is fixed; when
one more is needed, the fullest closes.  Each task packs its pieces from the
longest to the shortest, so that short ones fill what long ones leave.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(WHITE_SPACE + "{50000,}")
END_OF_TEXT = "<|endoftext|>"
END_OF_DOCUMENT = 0
OPEN_SEQUENCES = 8192
PIECES_PER_TASK = 20_000


def load_tokenizer(folder: str | None = None, split_pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The byte-level tokenizer of the folder, by default the one that TOKENIZER_DIR names on this machine."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class TokenIds:
    """The token ids of texts of any length.

    White space before a word is one piece but for its last character.  The
    split pattern must step back for that, and runs out of stack on a million
    blanks; so very long white space is cut out first and encoded on its own.
    """

    def __init__(self, folder: str | None) -> None:
        self.folder, self.words, self.whole = folder, load_tokenizer(folder), None

    def of_part(self, text: str) -> list[int]:
        return self.words.encode(text, allowed_special="all") if END_OF_TEXT in text else self.words.encode_ordinary(text)

    def of(self, text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            self.whole = self.whole or load_tokenizer(self.folder, r"[\s\S]+")
            ends_piece = space.end() == len(text) or text.startswith(END_OF_TEXT, space.end())
            end = space.end() if ends_piece else space.end() - 1
            ids += self.of_part(text[at:space.start()]) + self.whole.encode_ordinary(text[space.start():end])
            at = end
        return ids + self.of_part(text[at:]) if at else self.of_part(text)


def _pieces(length: int, folder: str | None):
    """Cut each document's ids so that every piece but the first is a whole sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*tokens.of(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                rows += [(doc_id, k, i, j - i, zlib.crc32(ids[i:j])) for k, (i, j) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


class OpenSequences:
    """Sequences with free space, at most `limit` of them."""

    def __init__(self, length: int, limit: int) -> None:
        self.length, self.limit, self.made, self.open = length, limit, 0, 0
        self.with_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.bits = 0

    def take(self, free: int) -> int:
        """Take out a sequence with exactly this free space."""
        sequence = self.with_free[free].pop()
        if not self.with_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of this size, and its offset there."""
        if fitting := self.bits >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            if self.open == self.limit:
                self.take((self.bits & -self.bits).bit_length() - 1)
            free, sequence, self.made = self.length, self.made, self.made + 1
        if left := free - size:
            self.with_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.length - free


def _pack(length: int, open_sequences: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(length, open_sequences)
        for batch in batches:
            placed = [sequences.place(size) for size in batch.column("length").to_pylist()]
            number, offset = zip(*placed) if placed else ((), ())
            base = np.asarray(batch.column("task")).astype(np.int64) << 40
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")},
                "sequence_id": pa.array(base + np.array(number, np.int64)), "offset": pa.array(offset, pa.int64()),
            })

    return run


def pack_documents(documents: DataFrame, length: int = 2048, tokenizer_folder: str | None = None,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Where each piece of each document lies in training sequences of `length` tokens.

    A document is its token ids and a closing 0; a null text is empty.  Returns
    doc_id, piece (from 0), start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and
    offset (its place in that sequence).  Sequences are filled from 0 without
    gaps.  Repeated rows and rows without a doc_id are documents like others;
    other columns are ignored.
    """
    pieces = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(length, tokenizer_folder), "doc_id long, piece long, start long, length long, ids_crc32 long"))
    tasks = pieces.count() // PIECES_PER_TASK + 1
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("order", order).repartition(tasks, "order").withColumn("task", F.spark_partition_id())
            .sortWithinPartitions(F.desc("length"), "order", "doc_id", "piece").drop("order")
            .mapInArrow(_pack(length, open_sequences),
                        "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumn("piece", F.col("piece").cast("int")))
