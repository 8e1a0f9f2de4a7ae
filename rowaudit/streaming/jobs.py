"""Streaming jobs that keep keyed tables current.

Every job writes through ``foreachBatch`` into a :class:`KeyedTable`, keyed by batch
number, so a micro-batch replayed after a restart overwrites its own output instead of
adding to it, and the stream's checkpoint holds the offsets and aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.operators.merge import KeyedTable
from rowaudit.plans.referrals import granted_flag
from rowaudit.session import scratch_dir
from rowaudit.streaming.sources import read_stream


def run_to_end(stream: DataFrame, table: KeyedTable, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, upserting each micro-batch, then stop."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def reward_rollup_stream(logs: DataFrame) -> DataFrame:
    """Running per-referral rollup of a streamed reward log (update mode emits the
    referrals a micro-batch changed).  Re-delivered rows change nothing because every
    field is a maximum."""
    g = granted_flag()
    return logs.groupBy("user_referral_id").agg(
        F.max(g).alias("is_reward_granted"),
        F.max(F.when(g, F.col("created_at"))).alias("reward_granted_at"),
        F.max(F.when(g, F.col("source_transaction_id"))).alias("source_transaction_id"),
    )


def latest_state_stream(referrals: DataFrame) -> DataFrame:
    """Running newest state per referral of a streamed referral export."""
    others = [c for c in referrals.columns if c not in ("referral_id", "updated_at")]
    latest = referrals.groupBy("referral_id").agg(F.max(F.struct("updated_at", *others)).alias("_row"))
    return latest.select(
        *[F.col("referral_id") if c == "referral_id" else F.col(f"_row.{c}").alias(c) for c in referrals.columns]
    )


def stream_reward_rollup(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, table_dir: str | None = None
) -> DataFrame:
    """Keep the per-referral reward rollup current while log events stream in."""
    work = work_dir or scratch_dir(spark, "reward-rollup")
    table = KeyedTable(f"{work}/table", "user_referral_id")
    logs = read_stream(spark, source_dir, "user_referral_logs", table_dir)
    run_to_end(reward_rollup_stream(logs), table, f"{work}/checkpoint")
    return table.read(spark).select("user_referral_id", "is_reward_granted", "reward_granted_at", "source_transaction_id")


def stream_latest_referral_state(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, table_dir: str | None = None
) -> DataFrame:
    """Keep the newest state of each referral while exported states stream in."""
    work = work_dir or scratch_dir(spark, "referral-state")
    table = KeyedTable(f"{work}/table", "referral_id", ("max", "updated_at"))
    refs = read_stream(spark, source_dir, "user_referrals", table_dir)
    run_to_end(latest_state_stream(refs), table, f"{work}/checkpoint")
    return table.read(spark).select(*refs.columns)
