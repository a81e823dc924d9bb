"""Near-duplicate vectors, found by counting collisions of projections.

Vectors are projected on random directions.  Along each direction two vectors
collide if one lies in a window around the other.  Vectors within the wanted
similarity collide on nearly all directions, others on few: pairs with enough
collisions are verified by their exact cosine.

Vectors meet in buckets only.  A bucket holds the vectors of one label whose
projections fall into the same cells along several directions at once; more
vectors in a label mean more directions, so that a bucket seldom holds
unrelated vectors.  Buckets are made anew, along other directions, in as many
rounds as the target recall needs.  Within a bucket, vectors are sorted along
the first direction and compared with those near them.  A pair counts in the
first round in which it meets.  Buckets with many vectors are compared block
by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_groups import group_bounds, whole_groups
from encore.llm.components import connected_components, smallest_reachable
from encore.llm.storage import stored

DIRECTIONS = 24
WINDOW = 2.5
SCAN = 5.0
CELL = 10.0
UNRELATED = 0.25
BLOCK = 1024
PAIRS = 50_000


def collisions_needed(recall: float) -> int:
    """The largest count of collisions that pairs at the limit reach with this probability.

    Their projections differ by a normal deviate, which the window covers to
    WINDOW standard deviations.
    """
    p = math.erf(WINDOW / math.sqrt(2))
    reached = 0.0
    for count in range(DIRECTIONS, 0, -1):
        reached += math.comb(DIRECTIONS, count) * p ** count * (1 - p) ** (DIRECTIONS - count)
        if reached >= recall:
            return count
    return 1


def same_cell(distance: float, width: float) -> float:
    """How likely two unit vectors this far apart share a cell of this width, placed at random."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def buckets_needed(vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """Directions of a bucket, and rounds.

    With so many directions, a vector shares its bucket with UNRELATED vectors
    at right angles to it on average.  With so many rounds, pairs at the limit
    share one with the probability `recall`.
    """
    distance = math.sqrt(2 - 2 * similarity)
    width = CELL * distance
    along = max(1, math.ceil(math.log(max(vectors, 1) / UNRELATED) / -math.log(same_cell(math.sqrt(2), width))))
    return along, math.ceil(math.log(1 - recall) / math.log(1 - same_cell(distance, width) ** along))


def directions(size: int, count: int, number: int = 0) -> np.ndarray:
    return np.random.default_rng((size, number)).standard_normal((size, count))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors of one size in double precision, scaled to length one."""
    vectors = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _with_cells(width: float, along: int, rounds: int):
    """Adds `cells`: for each round a hash of the cells that a vector falls into."""
    rng = np.random.default_rng(along)
    places, factors = rng.random((rounds, along)), rng.integers(1, 2 ** 62, (rounds, along)) * 2 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, sizes = batch.column("vector"), np.diff(np.asarray(batch.column("vector").offsets))
            cells = np.zeros((len(sizes), rounds), np.int32)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                unit = unit_vectors(vectors.take(pa.array(own)))
                for k in range(rounds):
                    at = np.floor(unit @ directions(int(size), along, k + 1) / width + places[k]).astype(np.int64)
                    cells[own, k] = (at * factors[k]).sum(axis=1) >> 32
            starts = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * rounds)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(starts, pa.array(cells.reshape(-1)))],
                                  names=[*batch.schema.names, "cells"])

    return run


def _count_and_verify(similarity: float, recall: float):
    """Per task: how many vectors each one links with, and the smallest it reaches by links."""
    distance, needed = math.sqrt(2 - 2 * similarity), collisions_needed(recall)

    def linked(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Links between rows of the same task that are counted there, as row numbers."""
        task, ids, turn, block, within = (np.asarray(rows.column(c)) for c in ("task", "id", "round", "block", "within"))
        cells = np.asarray(rows.column("cells").flatten()).reshape(len(task), -1)
        vectors = unit_vectors(rows.column("vector"))
        along = vectors @ directions(vectors.shape[1], DIRECTIONS)
        order = np.lexsort((along[:, 0], task))
        bounds = group_bounds(task)
        end, first = np.repeat(bounds[1:], np.diff(bounds)), along[order, 0]
        left, apart, found = np.arange(len(task)), 0, []
        while len(left):
            apart += 1
            left = left[left + apart < end[left]]
            left = left[first[left + apart] - first[left] <= SCAN * distance]
            for some in np.array_split(left, len(left) // PAIRS + 1):
                a, b = order[some], order[some + apart]
                new = (ids[a] != ids[b]) & ((within[a] == 1) | (block[a] != block[b]))
                new &= (cells[a] == cells[b]).argmax(axis=1) == turn[a]
                a, b = a[new], b[new]
                near = (np.abs(along[a] - along[b]) <= WINDOW * distance).sum(axis=1) >= needed
                a, b = a[near], b[near]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= similarity
                found.append((a[near], b[near]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in whole_groups(batches, "task", rows=2 * BLOCK):
            sizes = np.diff(np.asarray(batch.column("vector").offsets))
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                ids, copies = np.asarray(rows.column("id")), np.asarray(rows.column("copies"))
                a, b = linked(rows)
                links = np.zeros(len(ids), np.int64)
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                reach = ids[smallest_reachable(len(ids), a, b)]
                some = links > 0
                yield pa.record_batch({k: pa.array(x[some]) for k, x in (("id", ids), ("links", links), ("reach", reach))})

    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least `similarity`.

    Takes vec_id (an integer), embedding (an array of numbers) and label.
    Returns one row per vector: vec_id; n_links, the other vectors it links
    with; component_id, the smallest vec_id that links lead to; kept, whether
    that is the vector itself.

    Vectors that are null, empty or zero, hold a null, NaN or infinite
    component, or have no label link with nothing.  Only vectors of the same
    size are compared.  Repeated rows of a vector count once, rows without a
    vec_id are left out, and other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), "label",
                             F.col("embedding").cast("array<double>").alias("vector")).where("id is not null")
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = vectors.where(f"label is not null and {finite} and exists(vector, x -> x <> 0)").distinct()
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    members = usable.join(classes, ["label", "vector"]).select("id", "least", "copies")
    # A vec_id may come with several vectors, so both name a row.
    classes = stored(classes.select(F.col("least").alias("id"), F.xxhash64("label", "vector").alias("digest"), "copies",
                                    F.xxhash64("label", F.size("vector")).alias("part"), "vector"))
    largest = classes.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    along, rounds = buckets_needed(largest, similarity, recall)
    width = CELL * math.sqrt(2 - 2 * similarity)
    dealt = stored(classes.mapInArrow(
        _with_cells(width, along, rounds), "id long, digest long, copies long, part long, vector array<double>, cells array<int>"))
    entries = dealt.select("id", "digest", "part", F.posexplode("cells").alias("round", "cell")).select(
        "id", "digest", "round", F.xxhash64("part", "round", "cell").alias("bucket"))
    # Stored, so that the join deals both sides out anew and can split a very common bucket.
    sizes = stored(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    met = (
        entries.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                "id", "digest", "round", "block", (F.col("block") == F.col("other")).cast("int").alias("within")))
    links = stored(
        met.join(dealt, ["id", "digest"]).select("task", "id", "copies", "round", "block", "within", "cells", "vector")
        .repartition("task").sortWithinPartitions("task", "id")
        .mapInArrow(_count_and_verify(similarity, recall), "id long, links long, reach long"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "least")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    found = (members.join(counts, "least", "left").join(groups.withColumnRenamed("id", "least"), "least", "left")
             .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "least").alias("component_id")))
    return (vectors.select("id").distinct().join(found, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
