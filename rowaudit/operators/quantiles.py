"""Exact order statistics per group without gathering a group in one task.

The value at rank k of a group is found by narrowing down.  A histogram of coarse
value buckets per group (a partial aggregate, small) locates the bucket holding rank k
and the rank left inside it; only that bucket's rows go on to a finer histogram, and so
on down to single values.  Every step is an aggregate plus a running count over at most
(coarse width / fine width) buckets of one group, so no task ever holds a whole group,
however many rows one group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_at_rank(
    df: DataFrame, group: list[str], value: str, rank: str, widths: tuple[int, ...] = (3_600_000_000, 1_000_000, 1)
) -> DataFrame:
    """Per group, the ``rank``-th smallest ``value`` (1-based; a long column).

    ``df`` holds the rows with ``group``, a long ``value`` and the wanted ``rank`` of
    their group (the same on every row of a group).  ``widths`` are the bucket widths of
    the successive histograms, coarse to fine, ending with 1.
    """
    rows = df.select(*group, value)
    target = df.groupBy(*group).agg(F.first(rank).alias("_k"))
    parent = None
    for level, width in enumerate(widths):
        b = F.floor(F.col(value) / F.lit(width)).alias("_b")
        cur = rows.select(*group, value, b)
        if parent is not None:
            cur = cur.join(target.select(*group, F.col("_b").alias("_pb")), group).filter(
                F.floor(F.col(value) / F.lit(widths[level - 1])) == F.col("_pb")
            ).drop("_pb")
        hist = cur.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy(*group).orderBy("_b")
        hist = hist.withColumn("_upto", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        hit = hist.join(target.select(*group, "_k"), group).filter(
            (F.col("_upto") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_upto"))
        )
        target = hit.select(*group, "_b", (F.col("_k") - (F.col("_upto") - F.col("_n"))).alias("_k"))
        parent = width
    return target.select(*group, (F.col("_b") * F.lit(widths[-1])).cast("long").alias(value))
