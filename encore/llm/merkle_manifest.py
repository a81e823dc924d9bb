"""A manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of a tree for each group (a source, say).  Every 16
neighbours are hashed together, level by level, until one digest is left, and
the groups' digests are hashed the same way into the root.  Each inner node is
stored as a record of its digest and its children.

Proofs are found from the root down: requests for leaves look up the record of
the digest they have reached, take the child that the next digit of their
leaf's rank names, and note the others.  Requests that still share a path
travel as one row, so the root is looked up once and not once for each leaf.
Read backwards, the notes are what a reader needs to get from a row to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored

FAN = 16
PATH = "array<struct<left:string,right:string>>"
ROW_BITS = 33  # monotonically_increasing_id keeps a row's place in its task in the lower bits


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values as text, each behind its length in bytes; a null is a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run["left"], digest, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their rank within `group`, from 0, and the group's size `n`.

    A global sort deals a large group out to many tasks; ranks are places within
    a task plus the group's rows in earlier tasks.
    """
    placed = stored(rows.orderBy("group", *order).withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumns({"task": F.shiftright("place", ROW_BITS), "place": F.col("place").bitwiseAND((1 << ROW_BITS) - 1)})
    spans = placed.groupBy(F.col("group").alias("of"), F.col("task").alias("by")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("of")
    spans = spans.select("of", "by", (F.sum("rows").over(group.orderBy("by")) - F.col("rows") - F.col("first")).alias("shift"),
                         F.sum("rows").over(group).alias("n"))
    return (placed.join(spans, (F.col("task") == F.col("by")) & F.col("group").eqNullSafe(F.col("of")))
            .withColumn("rank", F.col("place") + F.col("shift")).drop("place", "task", "of", "by", "shift"))


def _grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The top of each group's tree over its nodes (group, rank, n, digest), and the records of all inner nodes."""
    tops, records, height = None, None, 0
    while True:
        done = nodes.where("n = 1").select("group", "digest", F.lit(height).alias("height"))
        tops = done if tops is None else tops.union(done)
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            return stored(tops), records
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda x: x["digest"])
        nodes = stored(
            nodes.groupBy("group", F.expr(f"rank div {FAN}").alias("up"), F.expr(f"(n + {FAN - 1}) div {FAN}").alias("n"))
            .agg(children.alias("children")).withColumnRenamed("up", "rank")
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        own = nodes.select("digest", "children")
        records, height = own if records is None else records.union(own), height + 1


def _others(children: str, digit: Column) -> Column:
    """The children on the left and on the right of the chosen one, as text."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), digit), "").alias("left"),
        F.array_join(F.slice(children, digit + 2, F.lit(FAN)), "").alias("right"))


def _from_top(tops: DataFrame, group: Column, path: Column) -> DataFrame:
    return tops.select(group.alias("group"), F.lit(0).cast("long").alias("node"), "digest", "height", path.alias("path"))


def _descend(reached: DataFrame, records: DataFrame | None, steps: int, until: int) -> DataFrame:
    """Follow every path from nodes (group, node, digest, height, path) down to those `until` levels above the leaves."""
    if records is None:
        return reached
    records = records.select(F.col("digest").alias("of"), "children").dropDuplicates(["of"])
    for _ in range(steps):
        # A node that is low enough finds no record, and stays as it is.
        found = reached.join(records, (F.col("digest") == F.col("of")) & (F.col("height") > until), "left")
        down = found.select("*", F.posexplode_outer("children").alias("digit", "child"))
        reached = down.select(
            "group", F.coalesce(F.col("node") * FAN + F.col("digit"), "node").alias("node"), F.coalesce("child", "digest").alias("digest"),
            (F.col("height") - F.col("child").isNotNull().cast("int")).alias("height"),
            F.when(F.col("child").isNull(), F.col("path")).otherwise(F.concat("path", F.array(_others("children", F.col("digit"))))).alias("path"))
    return reached


def dataset_manifest(rows: DataFrame, key: str, group: str, fields: list[str], also: dict[str, Column] | None = None) -> DataFrame:
    """One row for each row given: its key, leaf, subroot (of its group), root and proof.

    A leaf is the digest of the row's `fields`.  Leaves of a group stand in the
    order of the key, then of the digest, nulls first; groups in their own
    order, null first.  `proof` lists, from the leaf up to the root, the digests
    on the left and on the right of the path at each level; `folded` leads from
    it to the root.  `also` names further columns to keep, computed from the
    row.  Repeated rows are leaves of their own.  No rows give no manifest.
    """
    also = also or {}
    leaves = stored(rows.select(
        F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), row_digest([F.col(f"`{f}`") for f in fields]).alias("digest"),
        F.struct(F.lit(0), *[value.alias(name) for name, value in also.items()]).alias("also")))
    leaves = _ranked(leaves, ["key", "digest"])
    subroots, records = _grown(leaves.select("group", "rank", "n", "digest"))
    groups = stored(_ranked(subroots.select(F.lit(0).alias("group"), F.col("group").alias("of_group"), "digest", "height"), ["of_group"]))
    roots, group_records = _grown(groups.select("group", "rank", "n", "digest"))
    root = roots.first()

    above = _descend(_from_top(roots, F.lit(0), F.expr("array()").cast(PATH)), group_records, root.height if root else 0, 0)
    entered = groups.select(F.col("of_group").alias("group"), "rank", "digest", "height").join(
        above.select(F.col("node").alias("rank"), "path"), "rank")
    tallest = subroots.agg(F.max("height")).first()[0] or 0
    parents = _descend(_from_top(entered, F.col("group"), F.col("path")), records, tallest - 1, 1)
    if records is not None:
        parents = parents.join(records.select(F.col("digest").alias("of"), "children").dropDuplicates(["of"]),
                               (F.col("digest") == F.col("of")) & (F.col("height") == 1), "left")
    else:
        parents = parents.withColumn("children", F.lit(None).cast("array<string>"))
    parents = parents.join(subroots.select(F.col("group").alias("top_of"), F.col("digest").alias("subroot")), F.col("group").eqNullSafe(F.col("top_of")))
    parents = parents.select(F.col("group").alias("parent_group"), "node", "path", "children", "subroot")

    digit = (F.col("rank") % FAN).cast("int")
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", F.array(_others("children", digit))))
    return leaves.join(parents, (F.expr(f"rank div {FAN}") == F.col("node")) & F.col("group").eqNullSafe(F.col("parent_group"))).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
        F.reverse(path).alias("proof"), *[F.col("also")[name].alias(name) for name in also])
