"""Reward grants followed while the log streams in: each one matched to the payment it names,
and an alarm for every reward that isn't granted in time.

Both jobs read the log in id order and drop rows that come later than the allowed lateness
(see :mod:`rowaudit.streaming.hourly`).  Everything they store is named by batch number or
written by Spark's own file sink, so a batch repeated after a stop replaces its output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.functions.text import title_case
from rowaudit.plans.referrals import granted_flag
from rowaudit.plans.rewards import due_rewards
from rowaudit.session import ensure_checkpoint_dir, scratch_dir
from rowaudit.sources.tables import REFERRAL_TABLES, load_tables
from rowaudit.streaming.hourly import LATENESS, LOG_COLUMNS, drop_late
from rowaudit.streaming.sources import read_stream

GRANT_COLUMNS = "id long, user_referral_id string, source_transaction_id string, created_at timestamp"
MATCH_WITHIN = dt.timedelta(days=30)
GRANT_DUE_WITHIN = dt.timedelta(days=14)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def collect_grants(
    logs: DataFrame, work: str, after_batch: Callable[[int, int | None], None] | None = None
) -> None:
    """Store the granting rows of a streamed log that come in time, one folder per batch under
    ``work/grants``, until all rows available now are read.

    ``after_batch`` receives the batch number and the greatest event time so far, in
    microseconds.
    """
    spark = logs.sparkSession

    def process(batch: DataFrame, number: int) -> None:
        before = spark.read.parquet(f"{work}/seen/{number - 1}").first()[0] if number else None
        newest = batch.agg(F.max(F.unix_micros("created_at"))).first()[0]
        seen = max((t for t in (before, newest) if t is not None), default=None)
        grants = drop_late(batch, LATENESS, before).filter(granted_flag()).drop("is_reward_granted")
        grants.write.mode("overwrite").parquet(f"{work}/grants/{number}")
        if after_batch:
            after_batch(number, seen)
        spark.createDataFrame([(seen,)], "seen long").write.mode("overwrite").parquet(f"{work}/seen/{number}")

    columns = [*LOG_COLUMNS, "source_transaction_id"]
    query = (
        logs.select(*columns)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work}/log-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def match_grants(payments: DataFrame, grants: DataFrame) -> DataFrame:
    """Join two streams: paid payments, and grants that name them within 30 days either way.

    Watermarks let Spark forget payments and grants that can no longer meet.  They lag behind
    the lateness that the log allows, so that no row counts as late here.
    """
    paid = (
        payments.filter((title_case("transaction_status") == "Paid") & F.col("transaction_id").isNotNull())
        .select("transaction_id", "transaction_at")
        .withWatermark("transaction_at", "1 day")
        .dropDuplicates(["transaction_id", "transaction_at"])
    )
    named = (
        grants.filter(F.col("source_transaction_id").isNotNull())
        .select(F.col("id").alias("log_id"), "user_referral_id", "source_transaction_id", F.col("created_at").alias("granted_at"))
        .withWatermark("granted_at", f"{LATENESS.days + 1} days")
        .dropDuplicates(["log_id", "granted_at"])
    )
    # Spark derives from the range how long to keep rows.  Its days follow the session zone, so
    # the range is a day wider than the exact distance.
    days = F.make_dt_interval(F.lit(MATCH_WITHIN.days + 1))
    in_range = F.col("granted_at").between(F.col("transaction_at") - days, F.col("transaction_at") + days)
    distance = F.abs(F.unix_micros("granted_at") - F.unix_micros("transaction_at"))
    same = F.col("source_transaction_id") == F.col("transaction_id")
    return paid.join(named, same & in_range & (distance <= _micros(MATCH_WITHIN))).select(
        "transaction_id", "transaction_at", "log_id", "user_referral_id", "granted_at"
    )


def stream_payment_grants(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    table_dirs: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every grant next to the payment it names, whichever of the two comes first."""
    work = work_dir or scratch_dir(spark, "payment-grants")
    payments, logs = (
        read_stream(spark, source_dir, name, (table_dirs or {}).get(name), max_files_per_trigger)
        for name in ("paid_transactions", "user_referral_logs")
    )
    collect_grants(logs, work)
    grants = spark.readStream.schema(GRANT_COLUMNS).option("recursiveFileLookup", True).parquet(f"{work}/grants")
    query = (
        match_grants(payments, grants)
        .writeStream.format("parquet")
        .option("path", f"{work}/matches")
        .option("checkpointLocation", f"{work}/match-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/matches")


class _OpenRewards:
    """Due rewards that are neither granted in time nor reported, kept from batch to batch."""

    def __init__(self, due: DataFrame, work: str):
        self.due, self.work, self.open = due, work, None

    def _stored(self, kind: str, numbers: range, schema: str) -> DataFrame:
        spark = self.due.sparkSession
        paths = [f"{self.work}/{kind}/{n}" for n in numbers]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _without_granted(self, rewards: DataFrame, grants: DataFrame) -> DataFrame:
        first = grants.groupBy("user_referral_id").agg(F.min("created_at").alias("granted_at"))
        in_time = (F.col("referral_id") == F.col("user_referral_id")) & (F.col("granted_at") <= F.col("due_at"))
        return rewards.join(first, in_time, "left_anti")

    def after_batch(self, number: int, seen: int | None) -> None:
        """Report what can no longer be granted in time; the rest stays open."""
        if self.open is None:  # first batch of this run: what earlier runs stored still counts
            reported = self._stored("alarms", range(number), "referral_id string")
            granted = self._stored("grants", range(number), GRANT_COLUMNS)
            self.open = self._without_granted(self.due.join(reported, "referral_id", "left_anti"), granted)
        grants = self._stored("grants", range(number, number + 1), GRANT_COLUMNS)
        waiting = self._without_granted(self.open, grants).withColumn("_over", self._is_over(seen)).checkpoint()
        waiting.filter("_over").drop("_over").write.mode("overwrite").parquet(f"{self.work}/alarms/{number}")
        self.open = waiting.filter("NOT _over").drop("_over")

    @staticmethod
    def _is_over(seen: int | None) -> Column:
        """A grant by the due time would now be dropped as late."""
        return F.lit(False) if seen is None else F.unix_micros("due_at") + _micros(LATENESS) < seen


def stream_overdue_rewards(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    table_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An alarm for every due reward without a grant within 14 days of its payment.

    It is raised in the batch that rules out a grant in time, and stays if one comes later.
    """
    ensure_checkpoint_dir(spark)
    work = work_dir or scratch_dir(spark, "overdue-rewards")
    rewards = due_rewards(load_tables(spark, source_dir, REFERRAL_TABLES))
    due_at = F.timestamp_micros(F.unix_micros("due_from") + _micros(GRANT_DUE_WITHIN))
    due = rewards.select("referral_id", due_at.alias("due_at"), "days_due").checkpoint()
    logs = read_stream(spark, source_dir, "user_referral_logs", table_dir, max_files_per_trigger)
    collect_grants(logs, work, _OpenRewards(due, work).after_batch)
    return spark.read.schema(due.schema).option("recursiveFileLookup", True).parquet(f"{work}/alarms")
