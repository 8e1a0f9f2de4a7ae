"""Reduce a table with repeated keys to one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | list[str], order: list[Column | str]) -> DataFrame:
    """Keep the first row per key by ``order`` (ascending unless a Column says otherwise).

    ``row_number() == 1`` next to its window lets Catalyst insert a per-partition group
    limit before the shuffle, so each map task sends at most one row per key even when
    one key holds a large share of the rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def keep_lowest_id(df: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Keep the snapshot with the lowest id per key (not the latest one).

    A NULL key forms one group and a NULL id sorts first, as in SQL.
    """
    return keep_first(df, key, [F.col(id_col).asc_nulls_first()])


def keep_latest(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keep the row with the greatest ``time_col`` per key.

    Done as an aggregate of ``max(struct(time, row))``: partial aggregation collapses
    every hot key on the map side, so no task receives all rows of one key.  Ties on
    the time are broken by the rest of the row, which makes the choice deterministic.
    """
    others = [c for c in df.columns if c not in (key, time_col)]
    latest = df.groupBy(key).agg(F.max(F.struct(time_col, *others)).alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
