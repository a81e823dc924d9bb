"""Rankings within a period: top-n lists and full positional ranks.

Order is count descending, then the key columns ascending in code-point
order (Spark compares strings by UTF-8 bytes, which is code-point order),
NULL first.  Ranks have no gaps and no ties: the key breaks every tie.

Top-n uses `row_number` with a literal bound, which Spark plans with a
partial per-task limit (WindowGroupLimit) before the shuffle, so each
period's window sees at most n rows per map task.

A full ranking cannot be limited that way, and one day may hold a very large
number of keys.  `rank_all` therefore never puts a whole period into one
task: it sorts globally (range partitioning with sampled bounds splits a big
period over many tasks), numbers rows inside each task, and adds the number
of the period's rows held by earlier tasks, from a table with one row per
task and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ranking_order(keys: list[str], count: str = "count") -> list[Column]:
    return [F.col(count).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def top_n_within(counts: DataFrame, period: list[str], keys: list[str], n: int,
                 count: str = "count", rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each period, with their rank."""
    w = Window.partitionBy(*period).orderBy(*ranking_order(keys, count))
    return counts.withColumn(rank, F.row_number().over(w).cast("bigint")).filter(F.col(rank) <= F.lit(n))


def rank_all(counts: DataFrame, period: list[str], keys: list[str],
             count: str = "count", rank: str = "rank") -> DataFrame:
    """Every row with its rank within its period, without a per-period task.

    The ordered rows are checkpointed, so the positions used for the offsets
    and for the rows themselves come from one materialized copy.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    order = [F.col(p).asc_nulls_first() for p in period] + ranking_order(keys, count)
    positioned = counts.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), _ROW_BITS).alias("_part")
    local = (F.col("_pos") - F.shiftleft(F.shiftright(F.col("_pos"), _ROW_BITS), _ROW_BITS)).alias("_local")
    located = positioned.select("*", part, local)
    # One row per (task, period): bounded by the number of tasks plus the
    # number of periods, since each task holds a contiguous run of periods.
    spans = located.groupBy("_part", *period).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*period).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = located.join(F.broadcast(spans), on=["_part", *period], how="inner")
    ranked = joined.withColumn(rank, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
    return ranked.drop("_pos", "_part", "_local", "_first", "_n", "_before")
