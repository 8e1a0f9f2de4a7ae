"""Keyed state tables maintained by merging batches: the newest state of each referral,
the member dimension and the reward rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.operators.dedup import keep_latest
from rowaudit.operators.merge import KeyedTable
from rowaudit.plans.referrals import member_current, reward_log_rollup
from rowaudit.session import scratch_dir
from rowaudit.sources.tables import load_table

REPLAY_BATCHES = 4


def split_batches(df: DataFrame, col: str, batches: int) -> list[DataFrame]:
    """Split a table into ``batches`` disjoint parts by a hash of ``col``."""
    b = F.pmod(F.xxhash64(col), F.lit(batches))
    return [df.filter(b == i) for i in range(batches)]


def upsert_latest_states(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of referral states: a stored row is replaced only by a newer one.
    The batch is first reduced to its newest row per referral."""
    table.upsert(keep_latest(batch, "referral_id", "updated_at"), batch_id)


def _load_states(spark: SparkSession, refs: DataFrame, path: str, batches: int) -> KeyedTable:
    table = KeyedTable(path, "referral_id", ("max", "updated_at"))
    first = table.next_batch(spark)
    for i, part in enumerate(split_batches(refs, "updated_at", batches)):
        upsert_latest_states(table, part, first + i)
    return table


def latest_referral_state(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """The newest state per referral, built by upserting the export in batches.

    With a kept ``work_dir`` the export is merged into what earlier runs stored there.
    """
    refs = load_table(spark, source_dir, "user_referrals")
    table = _load_states(spark, refs, f"{work_dir or scratch_dir(spark, 'latest-state')}/table", batches)
    return table.read(spark).select(*refs.columns)


def upsert_members(table: KeyedTable, snapshots: DataFrame, batch_id: int) -> None:
    """Merge a batch of member snapshots: the stored row stays unless the incoming
    snapshot has a lower id."""
    table.upsert(member_current(snapshots), batch_id)


def _load_members(spark: SparkSession, logs: DataFrame, path: str, batches: int) -> KeyedTable:
    table = KeyedTable(path, "user_id", ("min", "id"))
    first = table.next_batch(spark)
    for i, part in enumerate(split_batches(logs, "id", batches)):
        upsert_members(table, part, first + i)
    return table


def member_dimension_upsert(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """The member dimension built by merging snapshot batches (lowest id wins).

    With a kept ``work_dir`` the snapshots are merged into what earlier runs stored there.
    """
    logs = load_table(spark, source_dir, "user_logs")
    return _load_members(spark, logs, f"{work_dir or scratch_dir(spark, 'members')}/table", batches).read(spark)


def _load_rollup(spark: SparkSession, log: DataFrame, path: str, batches: int) -> KeyedTable:
    table = KeyedTable(path, "user_referral_id", ("greatest", None))
    first = table.next_batch(spark)
    for i, part in enumerate(split_batches(log, "id", batches)):
        table.upsert(reward_log_rollup(part), first + i)
    return table


def compact_keyed_tables(spark: SparkSession, source_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Load the referral, member and reward tables in batches and compact each.

    Returns, per stored table, the rows of its source and the rows stored afterwards: one
    per key.
    """
    counts = []
    for name, source, load in (
        ("referral_states", "user_referrals", _load_states),
        ("members", "user_logs", _load_members),
        ("reward_rollup", "user_referral_logs", _load_rollup),
    ):
        rows = load_table(spark, source_dir, source)
        table = load(spark, rows, f"{scratch_dir(spark, name)}/table", batches)
        table.compact(spark)
        for column, counted in (("source_rows", rows), ("stored_rows", table.stored(spark))):
            n = counted.agg(F.count(F.lit(1)).alias("n"))
            counts.append(n.select(F.lit(name).alias("table_name"), F.lit(column).alias("what"), "n"))
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    return every.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("what") == c, F.col("n"))).alias(c) for c in ("source_rows", "stored_rows")]
    )
