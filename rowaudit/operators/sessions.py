"""Gap-based sessions (bursts) per key, without one task per hot key.

Events of one key are split into a run whenever the gap to the previous event exceeds
a limit.  A per-key window would put all events of a hot key in one task, so events are
grouped by (key, time range) instead, with ranges cut at sampled quantiles of the event
time: the previous event within the range comes from a window over that group, and the
last event of earlier ranges from a small table of per-(key, range) maxima.  Run numbers
are counted the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.operators.ordered import order_ranges


def gap_runs(
    df: DataFrame, key: str, ts: str, max_gap_seconds: int, out_col: str = "run", ranges: int | None = None
) -> DataFrame:
    """Add ``out_col``: the run number of each event within its key (1, 2, ...).  A new
    run starts when the event is more than ``max_gap_seconds`` after the previous one
    (equal times stay in the run)."""
    d, _ = order_ranges(df, F.unix_micros(F.col(ts)), ranges)
    in_range = Window.partitionBy(key, "_r").orderBy(ts)
    d = d.withColumn("_prev_in_range", F.lag(ts).over(in_range))
    per_range = Window.partitionBy(key).orderBy("_r")
    # One row per key and range; the prefixes below run over ranges, not events.
    tails = d.groupBy(key, "_r").agg(F.max(ts).alias("_range_max"))
    tails = tails.withColumn("_prev_range_max", F.lag("_range_max").over(per_range))
    d = d.join(tails.select(key, "_r", "_prev_range_max"), [key, "_r"], "left")
    prev = F.coalesce(F.col("_prev_in_range"), F.col("_prev_range_max"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    d = d.withColumn("_start", F.when(prev.isNull() | (gap > max_gap_seconds * 1_000_000), 1).otherwise(0))
    # A range frame: events with equal times belong to one run, whatever their order.
    d = d.withColumn("_starts_in_range", F.sum("_start").over(in_range.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = d.groupBy(key, "_r").agg(F.sum("_start").alias("_range_starts"))
    starts = starts.withColumn(
        "_starts_before", F.sum("_range_starts").over(per_range.rowsBetween(Window.unboundedPreceding, -1))
    )
    d = d.join(starts.select(key, "_r", "_starts_before"), [key, "_r"], "left")
    run = F.coalesce(F.col("_starts_before"), F.lit(0)) + F.col("_starts_in_range")
    return d.withColumn(out_col, run.cast("long")).drop(
        "_r", "_prev_in_range", "_prev_range_max", "_start", "_starts_in_range", "_starts_before"
    )
