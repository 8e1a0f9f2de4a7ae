"""Rewards as money owed: what the rules make due, what the log granted, and what stands
between a referral and its reward."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.operators.rules import holds
from rowaudit.plans.referrals import details_from_tables, granted_flag, member_current, reward_terms
from rowaudit.sources.tables import REFERRAL_TABLES, load_tables


def _due(details: DataFrame) -> DataFrame:
    """Per referral: its greatest reward, and what the rows owe that meet every condition of a
    reward but the grant itself."""
    terms = reward_terms()
    terms.pop("granted")
    is_due = holds(reduce(and_, terms.values()))
    return details.groupBy("referral_id").agg(
        F.max("num_reward_days").alias("days"),
        F.max(F.when(is_due, F.col("num_reward_days"))).alias("days_due"),
        F.min(F.when(is_due, F.col("transaction_at"))).alias("due_from"),
    )


def due_rewards(t: dict[str, DataFrame]) -> DataFrame:
    """Referrals whose reward is due, with its days and the time of the payment, whatever the
    reward log says."""
    without_log = {**t, "user_referral_logs": t["user_referral_logs"].limit(0)}
    return _due(details_from_tables(without_log)).filter("days_due IS NOT NULL").select("referral_id", "days_due", "due_from")


def _grants(logs: DataFrame) -> DataFrame:
    """Per referral of the log that was granted a reward: number of grants and the first one."""
    return (
        logs.filter(granted_flag())
        .groupBy(F.col("user_referral_id").alias("referral_id"))
        .agg(F.countDistinct("id").alias("grants"), F.min("created_at").alias("first_granted_at"))
    )


def _ledger(t: dict[str, DataFrame]) -> DataFrame:
    return _due(details_from_tables(t)).join(_grants(t["user_referral_logs"]), "referral_id", "full")


def reward_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every referral whose reward is due, granted or both, with the days on either side.

    ``paid`` rewards are both, ``unpaid`` ones only due, ``undue`` ones only granted, and
    ``orphan`` grants name no referral at all.
    """
    due, granted = F.col("days_due").isNotNull(), F.col("grants").isNotNull()
    outcome = (
        F.when(due & granted, "paid").when(due, "unpaid").when(F.col("days").isNotNull(), "undue").otherwise("orphan")
    )
    return (
        _ledger(load_tables(spark, source_dir, REFERRAL_TABLES))
        .filter(due | granted)
        .select(
            "referral_id",
            outcome.alias("outcome"),
            F.coalesce("days_due", F.lit(0)).alias("days_due"),
            F.when(granted, F.coalesce("days", F.lit(0))).otherwise(0).alias("days_granted"),
            F.coalesce("grants", F.lit(0)).alias("grants"),
            "first_granted_at",
        )
    )


def grant_wait_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per club and day of waiting: due rewards still open before, granted that day, and the
    share that stays open beyond it (the product-limit estimate).

    Rewards still open when the log ends count as at risk until then.  Cases are counted per
    club and day before any window, so a club's history is one row per day.
    """
    t = load_tables(spark, source_dir, REFERRAL_TABLES)
    newest = F.max(F.struct("updated_at", "referrer_id"))
    referrers = t["user_referrals"].groupBy("referral_id").agg(newest["referrer_id"].alias("user_id"))
    clubs = member_current(t["user_logs"]).select("user_id", "homeclub")
    log_end = t["user_referral_logs"].agg(F.max("created_at").alias("log_end"))  # one row
    until = F.unix_micros(F.coalesce("first_granted_at", "log_end"))
    wait = F.greatest(F.floor((until - F.unix_micros("due_from")) / 86_400_000_000), F.lit(0))
    days = (
        _ledger(t)
        .filter("days_due IS NOT NULL")
        .join(F.broadcast(log_end), F.col("due_from") <= F.col("log_end"))
        .join(referrers, "referral_id", "left")
        .join(clubs, "user_id", "left")
        .groupBy(F.coalesce("homeclub", F.lit("Unknown")).alias("club"), wait.alias("day"))
        .agg(F.count(F.lit(1)).alias("cases"), F.count("first_granted_at").alias("granted"))
    )
    later = Window.partitionBy("club").orderBy(F.desc("day"))
    earlier = Window.partitionBy("club").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.withColumn("at_risk", F.sum("cases").over(later))
        .filter("granted > 0")
        .withColumn("open_share", F.product(1 - F.col("granted") / F.col("at_risk")).over(earlier))
        .select("club", "day", "at_risk", "granted", "open_share")
    )


def reward_rule_blockers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per condition of a valid reward: rows that fail it, those that fail it alone, and the
    reward days that this one condition holds back."""
    details = details_from_tables(load_tables(spark, source_dir, REFERRAL_TABLES))
    terms = reward_terms()
    failed = details.select(
        "num_reward_days", F.array(*[F.when(~holds(c), F.lit(name)) for name, c in terms.items()]).alias("failed")
    ).select("num_reward_days", F.array_compact("failed").alias("failed"))
    # One row per combination of failed conditions, at most two to the number of them.
    patterns = failed.groupBy("failed").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("num_reward_days").cast("long")).alias("days")
    )
    names = details.sparkSession.createDataFrame([(n,) for n in terms], "term string")
    alone = F.size("failed") == 1
    counts = patterns.select("*", F.explode("failed").alias("term")).groupBy("term").agg(
        F.sum("rows").alias("failing_rows"),
        F.sum(F.when(alone, F.col("rows"))).alias("sole_rows"),
        F.sum(F.when(alone, F.col("days"))).alias("sole_reward_days"),
    )
    columns = ("failing_rows", "sole_rows", "sole_reward_days")
    return names.join(counts, "term", "left").select("term", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns])
