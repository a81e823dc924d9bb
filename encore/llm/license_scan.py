"""Licence notices in texts: named licences, and short notices with small errors.

A notice with at most k errors, cut into k + 1 pieces, still has one piece
intact.  All pieces of all notices are searched for at once; around each hit
the regex library looks for the whole notice with at most k errors, and
reports where it stands and how many errors it has.

Apart from that, the plain names of licences are found word by word.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text_bytes import WORD_BYTE

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices as they are usually worded, in lower case, with the licence each one names.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "licensed under the apache license": "apache",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the mozilla public license": "mpl",
    "licensed under the bsd license": "bsd",
    "licensed under cc by-nc": "cc-by-nc",
    "licensed under cc by-sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "released into the public domain": "public-domain",
    "permission is hereby granted, free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
LETTERS_PER_ERROR = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def errors_allowed(notice: str) -> int:
    return len(notice) // LETTERS_PER_ERROR


class Scanner:
    """Searches lower-cased texts for names and notices."""

    def __init__(self, names: dict[str, str], notices: dict[str, str]) -> None:
        self.names = [(re.compile(rf"(?<!{WORD})" + rf"(?:(?!{WORD})[\s\S])+".join(words) + rf"(?!{WORD})"), max(words, key=len), label)
                      for name, label in names.items() for words in [name.split()]]
        self.notices = []
        self.seeds = ahocorasick.Automaton()
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, label) in enumerate(notices.items()):
            errors = errors_allowed(notice)
            self.notices.append((regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}"), len(notice) + errors, errors, label))
            cuts = np.linspace(0, len(notice), errors + 2).astype(int)
            for i, j in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[i:j], []).append((k, int(i)))
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def named(self, text: str) -> list[tuple[int, str]]:
        """Where a licence's name begins, and its label."""
        return [(m.start(), label) for pattern, longest, label in self.names if longest in text for m in pattern.finditer(text)]

    def noticed(self, text: str) -> list[tuple[int, int, int, str]]:
        """Begin, end, errors and label of each notice; where several fit, the one with the fewest errors."""
        found = {}
        done: dict[int, int] = {}
        for end, (size, places) in self.seeds.iter(text):
            for k, at in places:
                pattern, longest, errors, label = self.notices[k]
                after = done.get(k, 0)
                if end + 1 - size < after:
                    continue
                begin = max(after, end + 1 - size - at - errors)
                if match := pattern.search(text, begin, begin + longest + errors):
                    found[match.start(), match.end(), label] = sum(match.fuzzy_counts)
                    done[k] = match.end()
        kept: list[tuple[int, int, int, str]] = []
        for (i, j, label), errors in sorted(found.items(), key=lambda x: (x[1], x[0][0] - x[0][1], x[0])):
            at = bisect(kept, (i,))
            if (not at or kept[at - 1][1] <= i) and (at == len(kept) or j <= kept[at][0]):
                kept.insert(at, (i, j, errors, label))
        return kept


def count_words(data: bytes) -> int:
    inside = WORD_BYTE[np.frombuffer(data, np.uint8)] != 0
    return int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum())


def _scan(names: dict[str, str], notices: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(names, notices)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64()), ("label", pa.string())]))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode("utf-8", "replace").lower()
                text = data.decode()
                named = scanner.named(text)
                places = [at for at, _ in named]
                first, last = (count_words(text[:at].encode()) for at in (min(places), max(places))) if named else (None, None)
                rows.append((
                    count_words(data), len(named), first, last,
                    sorted({label for _, label in named}),
                    [dict(zip(("start", "end", "errors", "label"), x)) for x in scanner.noticed(text)]))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                **{c: pa.array(v, pa.int64()) for c, v in zip(("n_words", "n_names", "first_word", "last_word"), columns)},
                "names": pa.array(columns[4], pa.list_(pa.string())), "notices": pa.array(columns[5], kind),
            })

    return run


def scan_licenses(documents: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """What each document says about its licence.

    Returns doc_id; n_words; n_names, the places where a licence's name stands;
    first_word and last_word, the first and last of them, in words from 0;
    names, their labels; and notices: start, end (in characters), errors and
    label of each short notice found.  One row for each row given; a null text
    is empty.  Other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan(names, notices),
        "doc_id long, n_words long, n_names long, first_word long, last_word long, names array<string>, "
        "notices array<struct<start: long, end: long, errors: long, label: string>>")
