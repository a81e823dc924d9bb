"""How the sources of each language differ from one another in their words.

Words are counted without a Python object for each: those of up to 8 bytes are
packed into one 64-bit number and those of up to 16 into two, which a radix
sort brings together; longer ones are sorted as bytes, each length apart.
Runs of equal words give the counts.  Spark sums them up over all texts.

Shares are whole numbers (parts of SCALE), smoothed so that none is zero, and
two sources differ by a chi-square sum over the words of their language.  All
arithmetic is exact, so results don't depend on how the work is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.text_bytes import parts, utf8

SCALE = 1_000_000_000
BLOCK = 256
CELLS = 1 << 20
SPREAD = 256

# For each byte: its lower-case form if it belongs to words (letters and all non-ASCII characters), else 0.
LETTER = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of 64-bit columns, the first column counting most: 16 bits at a time, from the last."""
    order = np.arange(len(words[0]))
    for column in reversed(words):
        for shift in range(0, 64, 16):
            digit = ((column >> np.uint64(shift)) & np.uint64(0xFFFF)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each place on as a number, the first byte highest, zeros after the last."""
    out = np.zeros(len(first), np.uint64)
    for k in range(8):
        byte = np.where(k < size, data[np.minimum(first + k, len(data) - 1)], 0)
        out = (out << np.uint64(8)) | byte.astype(np.uint64)
    return out


def _runs(columns: list[np.ndarray], order: np.ndarray, group: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """One word of each run of equal words in a group, how long the run is and how many texts it spans."""
    changed = np.zeros(len(order), bool)
    changed[0] = True
    for column in (*columns, group):
        changed[1:] |= column[order[1:]] != column[order[:-1]]
    new_text = changed.copy()
    new_text[1:] |= text[order[1:]] != text[order[:-1]]
    begins = np.flatnonzero(changed)
    return order[begins], np.diff(np.append(begins, len(order))), np.add.reduceat(new_text.astype(np.int64), begins)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The lower-cased bytes, and where each word begins, how long it is and which text holds it."""
    letter = LETTER[data]
    inside = letter != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    first = np.flatnonzero(begins)
    return letter, first, np.flatnonzero(ends) + 1 - first, np.searchsorted(bounds, first, "right") - 1


def count_words(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
    """For each bucket of word lengths: group, count, number of texts and bytes of each different word in a group.

    `group` numbers each text's group; texts of a group must stand together.
    """
    letter, first, size, text = word_spans(data, bounds)
    lower = letter.tobytes()
    for low, high in ((1, 8), (9, 16)):
        some = np.flatnonzero((size >= low) & (size <= high))
        if not len(some):
            continue
        at, n = first[some], size[some]
        columns = [packed(letter, at, n)] if high == 8 else [packed(letter, at, n), packed(letter, at + 8, n - 8)]
        chosen, counts, texts = _runs(columns, radix_order(columns), group[text[some]], text[some])
        yield group[text[some]][chosen], counts, texts, [lower[a:a + k] for a, k in zip(at[chosen].tolist(), n[chosen].tolist())]
    for length in np.unique(size[size > 16]).tolist():
        some = np.flatnonzero(size == length)
        at = first[some]
        if len(at) == 1:
            rows = np.zeros(1, np.int64)
        else:
            _, rows = np.unique(np.array([lower[a:a + length] for a in at.tolist()], f"S{length}"), return_inverse=True)
        chosen, counts, texts = _runs([rows], np.argsort(rows, kind="stable"), group[text[some]], text[some])
        yield group[text[some]][chosen], counts, texts, [lower[a:a + length] for a in at[chosen].tolist()]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        rows = pa.table(part).append_column("row", pa.array(range(part.num_rows))).sort_by([("lang", "ascending"), ("source", "ascending"), ("row", "ascending")])
        rows = rows.combine_chunks().to_batches()[0]
        langs, sources = rows.column("lang").to_pylist(), rows.column("source").to_pylist()
        new = [k == 0 or langs[k] != langs[k - 1] or sources[k] != sources[k - 1] for k in range(len(langs))]
        heads = np.flatnonzero(new)
        for group, counts, texts, words in count_words(*utf8(rows.column("text")), np.cumsum(new) - 1):
            head = pa.array(heads[group])
            yield pa.record_batch({
                "lang": rows.column("lang").take(head), "source": rows.column("source").take(head),
                "term": pa.array(words, pa.binary()).cast(pa.string()), "n": pa.array(counts, pa.int64()), "texts": pa.array(texts, pa.int64()),
            })


# A word's smoothed share of all kept words, in parts of SCALE, exact for counts of any size.
SHARE = f"1 + cast({SCALE} as decimal(10,0)) * cast({{}} + 1 as decimal(20,0)) div cast({{}} + {{}} as decimal(20,0))"


def _summed_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two sources of a language, their difference summed over the words of a batch."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in {*langs}:
            own = batch.filter(pa.array(langs == lang))
            table = np.array(own.column("unseen").flatten(), np.int64).reshape(own.num_rows, -1)
            row = np.repeat(np.arange(own.num_rows), pc.list_value_length(own.column("at")).to_numpy())
            table[row, own.column("at").flatten().to_numpy()] = own.column("p").flatten().to_numpy()
            n = table.shape[1]
            for low in range(0, n, BLOCK):
                block = table[:, low:low + BLOCK]
                total = np.zeros((block.shape[1], n), np.int64)
                step = max(1, CELLS // total.size)
                for k in range(0, len(table), step):
                    p, q = block[k:k + step, :, None], table[k:k + step, None, :]
                    total += ((p - q) ** 2 // q).sum(axis=0)
                a, b = np.indices(total.shape).reshape(2, -1)
                yield pa.record_batch({
                    "lang": pa.array([lang] * total.size, pa.string()), "a": pa.array(a + low, pa.int32()), "b": pa.array(b, pa.int32()),
                    "value": pa.array(total.reshape(-1))})


def source_divergence(documents: DataFrame, fewest: int = 3, most_terms: int = 200) -> DataFrame:
    """What sets each source of a language apart: from other sources, and by which words.

    Takes text, lang and source; a null counts as an empty string.  Words are
    runs of letters and non-ASCII characters, with A-Z lower-cased; those that
    `fewest` or more documents of a language hold are kept.  A source gives a
    word p = 1 + floor(SCALE (count + 1) / (all its kept words + kept words of
    the language)), and another source or the whole language gives it q.

    Returns lang, source, part, item, value and rank.  In part `pair`, items
    are the other sources of the language, with floor((p - q)^2 / q) summed over
    all its kept words.  In part `term` they are the source's words with p > q
    of the language, the first `most_terms` by the same measure.  Ranks go by
    value, then item.  Each row counts as a document, repeated ones too, and
    other columns are ignored.  Sources without kept words still have pairs.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (texts.mapInArrow(_counted, "lang string, source string, term string, n long, texts long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    kept = stored(counts.groupBy("lang", "term").agg(
        F.sum("n").alias("in_lang"), F.sum("texts").alias("texts"), F.collect_list(F.struct("source", "n")).alias("held"),
    ).where(F.col("texts") >= fewest).select("lang", "term", "in_lang", "held"))
    held = kept.select("lang", "term", "in_lang", F.inline("held"))

    of_lang = kept.groupBy("lang").agg(F.count("*").alias("words"), F.sum("in_lang").alias("lang_total"))
    sources = stored(
        texts.select("lang", "source").distinct()
        .join(held.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(of_lang, "lang", "left").fillna(0, ["total", "words", "lang_total"]))
    beside = stored(
        sources.withColumn("unseen", F.when(F.col("words") > 0, F.expr(SHARE.format("0", "total", "words"))))
        .groupBy("lang", "words", "lang_total").agg(F.sort_array(F.collect_list(F.struct("source", "total", "unseen"))).alias("sources")))

    # Each language's words meet its list of sources in many tasks, since one language may have most of them.
    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    compared = (
        kept.withColumn("task", F.pmod(F.xxhash64("term"), F.lit(SPREAD)).cast("int"))
        .join(beside.withColumn("task", spread), ["lang", "task"])
        .withColumn("by", F.expr("transform(held, h -> struct(h.n, int(array_position(sources.source, h.source) - 1) as at))"))
        .select("lang", F.col("sources.unseen").alias("unseen"), F.col("by.at").alias("at"),
                F.expr(f"transform(by, h -> {SHARE.format('h.n', 'sources[h.at].total', 'words')})").alias("p")))
    differences = (
        compared
        .mapInArrow(_summed_differences, "lang string, a int, b int, value long")
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    numbered = beside.select("lang", F.posexplode("sources").alias("a", "one"), "sources")
    pairs = (
        numbered.select("lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other")).where("a <> b")
        .join(differences, ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))

    terms = (
        held.join(sources, ["lang", "source"])
        .withColumn("p", F.expr(SHARE.format("n", "total", "words"))).withColumn("q", F.expr(SHARE.format("in_lang", "lang_total", "words")))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(terms).where(F.col("rank") <= most_terms))
