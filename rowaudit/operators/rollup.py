"""Collapse an event log of grant flags to one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grant_rollup(
    log: DataFrame,
    key: str,
    granted: Column,
    time_col: str,
    ref_col: str,
    out_flag: str = "is_reward_granted",
    out_time: str = "reward_granted_at",
    out_ref: str = "source_transaction_id",
) -> DataFrame:
    """Per key: was anything ever granted, when last, and the greatest granting reference.

    The three maxima are independent; a later non-grant does not undo a grant.  The flag
    is NULL only when every flag of the key is NULL.  All three are idempotent under
    re-delivered rows, and the aggregate is partial on the map side, so a key holding a
    large share of the log does not overload one task.
    """
    g = granted
    return log.groupBy(key).agg(
        F.max(g).alias(out_flag),
        F.max(F.when(g, F.col(time_col))).alias(out_time),
        F.max(F.when(g, F.col(ref_col))).alias(out_ref),
    )
