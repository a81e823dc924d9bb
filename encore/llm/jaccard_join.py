"""Documents that share most of their word runs, found by a chosen-path join.

Every text becomes the set of its runs of five words, and every set a sketch:
for each of 64 random orders the smallest run.  A run of the join splits all
sets by the entries of the sketch at two sampled places, so that sets with a
sampled entry in common meet.  Buckets that stay large are split again the
same way, at places sampled for that bucket.  Two sets with similarity s
still meet in some last bucket with the probability x that solves
x = 1 - (1 - s x)**2, however often their buckets are split.  The join runs as
often as the target recall needs.

Small buckets are compared pair by pair, by sketch.  A large bucket that keeps
most of its documents when it is split holds many similar ones.  They are
compared with one of them first; only those that no such comparison connects
to it are then compared with all others, block by block.  Closeness only
gathers documents; in a second pass over the texts of those gathered, exact
intersections decide which pairs are links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_groups import whole_groups
from encore.llm.components import connected_components, smallest_reachable
from encore.llm.storage import stored
from encore.llm.text_bytes import parts, scramble, shingle_hashes, utf8, word_hashes

PLACES = 64
SPLIT_WAYS = 2
BUCKET = 100
SHRINKS = 0.5
BLOCK = 512
COLUMNS = 4096
MULTIPLIERS = (scramble(np.arange(1, PLACES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def runs_needed(similarity: float, target_recall: float) -> int:
    """How many runs of the join find a pair of this similarity with the target probability."""
    met = 1.0
    for _ in range(200):
        met = 1 - (1 - similarity * met) ** SPLIT_WAYS
    if met < 0.05:
        raise ValueError(f"similarity {similarity} is too low for splitting {SPLIT_WAYS} ways")
    return max(1, math.ceil(math.log(1 - target_recall) / math.log(1 - met)))


def _sketches(shingle_words: int):
    """Per document: a digest of its word sequence and its sketch; null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            words, first = word_hashes(*utf8(part.column("text")))
            shingles, bounds = shingle_hashes(words, first, shingle_words)
            full = np.flatnonzero(np.diff(bounds))
            entries = np.zeros((len(full), PLACES), np.int32)
            digest = np.zeros((2, len(full)), np.int64)
            if len(full):
                at = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
                for k, salt in enumerate((1, 2)):
                    mixed = scramble(words * np.uint64(2 * salt + 1) + scramble(at + np.uint64(salt << 40)))
                    digest[k] = np.add.reduceat(mixed, first[full]).view(np.int64)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for k, by in enumerate(MULTIPLIERS):
                    entries[:, k] = np.minimum.reduceat(short * by, bounds[full]).view(np.int32)
            flat = pa.array(entries.reshape(-1))
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(full)),
                "digest": pa.array(digest[0]), "digest2": pa.array(digest[1]),
                "sketch": pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * PLACES), flat),
            })

    return run


def _close_in_buckets(enough: int):
    """Links between each entry of a bucket and the smallest one it reaches by close sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "node"):
            ids = np.asarray(rows.column("id"))
            sketch = np.asarray(rows.column("sketch").flatten()).reshape(-1, PLACES)
            end = np.repeat(bounds[1:], np.diff(bounds))
            left, found = np.arange(len(ids)), []
            for apart in range(1, int(np.diff(bounds).max())):
                left = left[left + apart < end[left]]
                for some in np.array_split(left, len(left) // 50_000 + 1):
                    same = (sketch[some] == sketch[some + apart]).sum(axis=1) >= enough
                    found.append((some[same], some[same] + apart))
            a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            root = smallest_reachable(len(ids), a, b)
            moved = root != np.arange(len(ids))
            yield pa.record_batch({"a": pa.array(ids[moved]), "b": pa.array(ids[root[moved]])})

    return run


def _close_across(enough: int):
    """Per task: links by close sketches between entries that ask and all others.

    Entries with the same `home` are connected already and count as one, so
    that a task has no more links than it has homes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "task", rows=2 * BLOCK):
            home, asks = np.asarray(rows.column("home")), np.asarray(rows.column("asks")) == 1
            sketch, found = np.asarray(rows.column("sketch").flatten()).reshape(-1, PLACES), [np.zeros((0, 2), np.int64)]
            for i, j in zip(bounds, bounds[1:]):
                asking, others = i + np.flatnonzero(asks[i:j]), i + np.flatnonzero(~asks[i:j])
                same = np.zeros((len(asking), len(others)), np.uint8)
                for k in range(PLACES):
                    same += sketch[asking, k][:, None] == sketch[others, k][None, :]
                a, b = np.nonzero(same >= enough)
                found.append(np.column_stack([asking[a], others[b]]))
            homes, at = np.unique(home, return_inverse=True)
            root = smallest_reachable(len(homes), *at[np.concatenate(found)].T)
            moved = root != np.arange(len(homes))
            yield pa.record_batch({"a": pa.array(homes[moved]), "b": pa.array(homes[root[moved]])})

    return run


def _close_in_large(large: DataFrame, sketches: DataFrame, enough: int) -> DataFrame:
    """Links (a, b) that connect all close entries of large buckets (node, id, size, pivot).

    Entries close to a pivot are connected by it.  The pivots of all buckets
    together connect most members of a group of near copies, so that only
    entries not connected to the pivot of their bucket are compared with all
    others there.
    """
    same = F.size(F.filter(F.zip_with("sketch", "wanted", lambda x, y: x == y), lambda x: x))
    pivots = stored(large.select("node", F.col("pivot").alias("id")).distinct().join(sketches, "id")
                    .select("node", F.col("sketch").alias("wanted")))
    judged = stored(large.join(sketches, "id").join(pivots, "node").select("node", "id", "size", "pivot", (same >= enough).alias("close")))
    links = stored(judged.where("close and id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct())
    homes = stored(connected_components(links))
    home = lambda of, name: homes.select(F.col("id").alias(of), F.col("component").alias(name))
    placed = stored(judged.join(home("id", "home"), "id", "left").join(home("pivot", "middle"), "pivot", "left")
                    .select("node", "id", "size", F.coalesce("home", "id").alias("home"), F.coalesce("middle", "pivot").alias("middle")))
    apart = placed.where("home <> middle")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    asking = stored(apart.groupBy("node").agg(blocks(F.count("*")).alias("asking")))
    own, each = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    everyone = placed.join(asking, "node").withColumn("blocks", blocks(F.col("size")))
    met = (everyone.select("node", "id", "home", own("blocks").alias("block"), each("asking").alias("other"), F.lit(0).alias("asks"))
           .union(everyone.where("home <> middle")
                  .select("node", "id", "home", each("blocks").alias("block"), own("asking").alias("other"), F.lit(1))))
    return links.union(
        met.select("id", "home", "asks", F.xxhash64("node", "block", "other").alias("task")).join(sketches, "id")
        .repartition("task").sortWithinPartitions("task", "id").select("task", "home", "asks", "sketch")
        .mapInArrow(_close_across(enough), "a long, b long"))


def _shingle_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            shingles, bounds = shingle_hashes(*word_hashes(*utf8(part.column("text"))), shingle_words)
            sets = [np.unique(shingles[i:j]).tobytes() for i, j in zip(bounds, bounds[1:])]
            yield pa.record_batch({
                **{c: part.column(c) for c in ("id", "copies", "gathered", "blocks")},
                "shingles": pa.array(sets, pa.binary()),
            })

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen[token] > 1
    column, owner = (np.cumsum(seen > 1) - 1)[token[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, [low, low + COLUMNS])
        table = np.zeros((len(sets), int(column[j - 1]) - low + 1), np.float32)
        table[owner[i:j], column[i:j] - low] = 1
        out += table @ table.T
    return out


def _exact_links(similarity: float):
    """Per group of sets: links of each set, and the smallest set it reaches by them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "task", rows=2 * BLOCK):
            ids, copies, block = (np.asarray(rows.column(c)) for c in ("id", "copies", "block"))
            raw = rows.column("shingles")
            links, reach = np.zeros(len(ids), np.int64), ids.copy()
            for i, j in zip(bounds, bounds[1:]):
                if j - i < 2:
                    continue
                sets = [np.frombuffer(raw[k].as_buffer(), np.uint64) for k in range(i, j)]
                shared = shared_counts(sets)
                size = np.array([len(s) for s in sets])
                linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-9
                linked &= ids[i:j, None] != ids[None, i:j]
                if block[i:j].min() != block[i:j].max():  # each block meets itself in a task of its own
                    linked &= block[i:j, None] != block[None, i:j]
                links[i:j] = linked @ copies[i:j]
                a, b = np.nonzero(np.triu(linked))
                reach[i:j] = ids[i:j][smallest_reachable(j - i, a, b)]
            yield pa.record_batch({"id": pa.array(ids), "links": pa.array(links), "reach": pa.array(reach)})

    return run


def _gathered(texts: DataFrame, similarity: float, target_recall: float) -> DataFrame:
    """Links (a, b) that connect every two texts that may be similar enough."""
    runs = runs_needed(similarity, target_recall)
    places = [(r, (r * SPLIT_WAYS + k) % PLACES) for r in range(runs) for k in range(SPLIT_WAYS)]
    entries = texts.select("id", F.lit(None).cast("long").alias("above"), F.explode(F.array(*[
        F.xxhash64(F.lit(r), F.lit(p), F.col("sketch")[p]) for r, p in places])).alias("node"))
    sketches = texts.select("id", "sketch")
    last = []
    while True:
        # Stored, so that the join deals both sides out anew and can split a very common bucket.
        sizes = stored(entries.groupBy("node").agg(
            F.count("*").alias("size"), F.max("above").alias("above"), F.min_by("id", F.xxhash64("id")).alias("pivot")).where("size > 1"))
        met = stored(entries.select("node", "id").join(sizes, "node"))
        done = (F.col("size") <= BUCKET) | F.coalesce(F.col("size") > SHRINKS * F.col("above"), F.lit(False))
        last.append(met.where(done).drop("above"))
        split = met.where(~done)
        if split.isEmpty():
            break
        entries = split.select("node", "id", "size").join(sketches, "id").select("id", F.col("size").alias("above"), F.explode(F.array(*[
            F.xxhash64("node", F.lit(k), F.get("sketch", F.pmod(F.xxhash64("node", F.lit(k)), F.lit(PLACES)).cast("int")))
            for k in range(SPLIT_WAYS)])).alias("node"))
    buckets = reduce(DataFrame.union, last)
    enough = math.floor(PLACES * similarity - 5 * math.sqrt(PLACES * similarity * (1 - similarity)))
    close = (buckets.where(F.col("size") <= BUCKET).join(sketches, "id").repartition("node").sortWithinPartitions("node", "id")
             .select("node", "id", "sketch").mapInArrow(_close_in_buckets(enough), "a long, b long"))
    large = buckets.where(F.col("size") > BUCKET)
    return close if large.isEmpty() else close.union(_close_in_large(large, sketches, enough))


def jaccard_join(documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                 target_recall: float = 0.9999) -> DataFrame:
    """Each document's class of equal texts, its links, and the group that links lead to.

    Takes doc_id (an integer) and text.  Returns doc_id; class_id, the smallest
    doc_id with the same words in the same order; n_links, how many other
    documents have a Jaccard similarity of at least `similarity`, counting
    those of its own class; group_id, the smallest doc_id reachable by links.

    A document with fewer words than a run has one run, of all of them.  One
    without words, or with a null text, links with nothing.  Rows that repeat a
    doc_id and its words count once; rows without a doc_id are left out.  Other
    columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketched = stored(documents.mapInArrow(
        _sketches(shingle_words), "doc_id long, digest long, digest2 long, sketch array<int>"))
    digests = ["digest", "digest2"]
    members = sketched.select("doc_id", *digests).distinct()
    classes = members.groupBy(*digests).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    members = stored(members.join(classes, digests).select("doc_id", "id", "copies"))
    texts = (sketched.withColumnRenamed("doc_id", "id")
             .join(members.where("doc_id = id").select("id"), "id").dropDuplicates(["id"]))
    near = stored(connected_components(_gathered(texts.select("id", "sketch"), similarity, target_recall)))

    sizes = near.groupBy(F.col("component").alias("gathered")).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = (near.withColumnRenamed("component", "gathered").join(sizes, "gathered")
              .join(members.where("doc_id = id").select("id", "copies"), "id"))
    sets = (documents.withColumnRenamed("doc_id", "id").join(wanted, "id")
            .select("id", "copies", "gathered", "blocks", "text")
            .mapInArrow(_shingle_sets(shingle_words), "id long, copies long, gathered long, blocks int, shingles binary"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    links = stored(
        sets.withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("task", F.xxhash64("gathered", F.least("block", "other"), F.greatest("block", "other")))
        .select("task", "id", "copies", "block", "shingles")
        .repartition("task").sortWithinPartitions("task", "id")
        .mapInArrow(_exact_links(similarity), "id long, links long, reach long"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    found = (members.join(counts, "id", "left").join(groups, "id", "left")
             .select("doc_id", "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("group_id")))
    return (documents.select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("group_id", "doc_id").alias("group_id")))
