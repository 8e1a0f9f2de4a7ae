"""What was known when: verdicts replayed through time, and leads as they were at each
referral."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.operators.ordered import latest_before
from rowaudit.plans.referrals import clean_tables, granted_flag, join_referrals, judge, reward_rules, with_defaults
from rowaudit.sources.tables import REFERRAL_TABLES, load_table, load_tables

PAYMENT_COLUMNS = ["transaction_status", "transaction_at", "transaction_type"]


def verdict_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of equal verdict and reason per referral, from its first state on.

    At any instant the newest state so far counts, with the payments and grants made so far.
    A verdict can only change when a state is exported, a payment of that state is made or the
    first reward is granted.  So each state is judged at these instants alone, and neighbours
    with the same result are merged.
    """
    t = load_tables(spark, source_dir, REFERRAL_TABLES)
    c = clean_tables(t)
    states = t["user_referrals"].dropDuplicates(["referral_id", "updated_at"])
    of_referral = Window.partitionBy("referral_id").orderBy("updated_at")
    c["referrals"] = states.withColumn("until", F.lead("updated_at").over(of_referral))
    c["rollup"] = (
        t["user_referral_logs"]
        .filter(granted_flag())
        .groupBy("user_referral_id")
        .agg(F.lit(True).alias("is_reward_granted"), F.min("created_at").alias("reward_granted_at"))
    )
    rows = join_referrals(c)
    # Instants within a state's time; of repeated payments each gives one.
    state = Window.partitionBy("referral_id", "updated_at")
    rows = rows.withColumn("paid_at", F.collect_set("transaction_at").over(state))
    later = "filter(array_append(paid_at, reward_granted_at), x -> x > updated_at AND (until IS NULL OR x < until))"
    rows = rows.withColumn("valid_from", F.explode(F.array_union(F.array("updated_at"), F.expr(later))))
    # A payment that is still to come is as good as none.
    unpaid_yet = F.coalesce(F.col("transaction_at") > F.col("valid_from"), F.lit(False))
    rows = rows.withColumn("to_come", unpaid_yet).withColumns(
        {
            **{p: F.when(~F.col("to_come"), F.col(p)) for p in PAYMENT_COLUMNS},
            "is_reward_granted": F.coalesce(F.col("reward_granted_at") <= F.col("valid_from"), F.lit(False)),
        }
    )
    judged = judge(with_defaults(rows))
    reasons = [r.message for r in reward_rules()[1]]
    order = F.when(F.col("is_business_logic_valid"), -1).otherwise(
        F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, reasons)), F.col("fraud_reason")), F.lit(0)), F.lit(99))
    )
    # Once any payment is made, those still to come don't count as missing.
    result = F.min(F.struct("to_come", order.alias("order"), "is_business_logic_valid", "fraud_reason"))
    verdicts = judged.groupBy("referral_id", "valid_from").agg(result.alias("v"))
    by_time = Window.partitionBy("referral_id").orderBy("valid_from")
    return (
        verdicts.select("referral_id", "valid_from", "v.is_business_logic_valid", "v.fraud_reason", "v.order")
        .withColumn("before", F.lag("order").over(by_time))
        .filter("before IS NULL OR before != order")
        .select(
            "referral_id",
            "valid_from",
            F.lead("valid_from").over(by_time).alias("valid_to"),
            "is_business_logic_valid",
            "fraud_reason",
        )
    )


def lead_status_at_referral(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exported state of a referral that came from a lead: the lead's snapshot in force."""
    states = (
        load_table(spark, source_dir, "user_referrals")
        .filter((F.col("referral_source") == "Lead") & F.col("referee_id").isNotNull())
        .dropDuplicates(["referral_id", "updated_at"])
        .select("referral_id", "updated_at", F.col("referee_id").alias("lead_id"))
    )
    snapshots = load_table(spark, source_dir, "lead_log").select(
        "lead_id",
        F.col("created_at").alias("updated_at"),
        F.col("id").alias("snapshot_id"),
        F.col("current_status").alias("lead_status"),
    )
    return latest_before(states, snapshots, "lead_id", "updated_at", ["snapshot_id", "lead_status"]).select(
        "referral_id", "updated_at", "lead_id", "snapshot_id", "lead_status"
    )
