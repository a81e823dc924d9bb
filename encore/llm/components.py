"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For vertices 0 to n-1 and links a[i]-b[i], the smallest vertex that each can reach."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id reachable, for every id in links (a, b).

    Each round points every vertex to its smallest neighbour and merges it
    with where that one points.  What stays are links between merged vertices,
    far fewer each time, until none is left.  A vertex with very many links
    is summed up before the shuffle.
    """
    # Both directions come from one row, so that the links are computed once.
    links = stored(links.where("a <> b").select(F.inline(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct())
    members = None
    while True:
        near = links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        after = near.select(F.col("a").alias("to"), F.col("to").alias("then"))
        moved = stored(near.join(after, "to").select("a", F.col("then").alias("to")))
        step = moved.select(F.col("a").alias("component"), "to")
        members = moved.select(F.col("a").alias("id"), F.col("to").alias("component")) if members is None else (
            members.join(step, "component", "left").select("id", F.coalesce("to", "component").alias("component")))
        links = stored(
            links.join(moved, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(moved, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a <> b").distinct())
        if links.isEmpty():
            return members
