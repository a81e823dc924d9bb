"""The manifest against a tree built by hand, and what its proofs show."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from encore.llm.merkle_manifest import dataset_manifest, folded, row_digest

FIELDS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over these digests, and what stands left and right of each one's path."""
    nodes, proofs = [(d, [k]) for k, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        nodes = [(sha("".join(d for d, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0][0], proofs


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: (row[0], leaf(row)))
        trees[name] = tree([leaf(row) for row in groups[name]])
    root, above = tree([trees[name][0] for name in names])
    return sorted((row[0], leaf(row), trees[name][0], root, proof + above[k])
                  for k, name in enumerate(names) for row, proof in zip(groups[name], trees[name][1]))


def check(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(run) for run in r.proof])
                   for r in dataset_manifest(frame, "doc_id", "source", FIELDS).collect())
    assert found == expected(rows)


def test_manifest_equals_a_tree_built_by_hand(spark):
    # A group of many levels, a last run of one, lone leaves, nulls, repeated rows, and more groups than one run takes.
    sizes = {"large": 600, "\u00e9": 17, None: 16, "": 1, **{f"s{k}": 1 + k for k in range(20)}}
    ids = iter(range(10_000))
    rows = [(next(ids), source, None if k % 7 == 0 else f"Text {k}\n\u4e2d") for source, n in sizes.items() for k in range(n)]
    check(spark, rows + rows[:3])


def test_a_single_row_and_a_single_group(spark):
    check(spark, [(1, "a", "x")])
    check(spark, [(k, "a", "x") for k in range(40)])


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    frame = spark.createDataFrame([(k, str(k % 3), "text") for k in range(100)], "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 42, "Text").otherwise(F.col("text"))
    manifest = dataset_manifest(frame, "doc_id", "source", FIELDS, {"now": row_digest([F.col("doc_id"), F.col("source"), changed])})
    wrong = manifest.where(folded(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [42]
