"""Data-quality checks around the audit: broken references, orphan and shared
payments, self-referrals, repeated referees, duplicated exports and late log rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.functions.text import whole_number
from rowaudit.operators.ordered import prior_max
from rowaudit.plans.referrals import (
    ROW_KEY,
    granted_flag,
    judged_referrals,
    member_current,
    reward_days,
)
from rowaudit.sources.tables import REFERRAL_TABLES, load_table, load_tables


def _distinct_keys(df: DataFrame, col: str, flag: str) -> DataFrame:
    return df.select(F.col(col).alias("_key")).filter(F.col("_key").isNotNull()).distinct().withColumn(flag, F.lit(True))


# Every reference the audit follows: (source table, column, target table, column).
EDGES = [
    ("user_referrals", "referrer_id", "user_logs", "user_id"),
    ("user_referrals", "referee_id", "lead_log", "lead_id"),
    ("user_referrals", "user_referral_status_id", "user_referral_statuses", "id"),
    ("user_referrals", "referral_reward_id", "referral_rewards", "id"),
    ("user_referrals", "transaction_id", "paid_transactions", "transaction_id"),
    ("user_referrals", "referral_id", "user_referral_logs", "user_referral_id"),
    ("user_referral_logs", "user_referral_id", "user_referrals", "referral_id"),
]


def reference_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference: source rows whose key is NULL, matches a target key, or dangles.

    Each edge counts its source rows per key first (a partial aggregate, so a hot key is
    one row per task), then joins those counts to the distinct target keys: only keys
    and counts move, never the source rows.  A reward id is read as an integer; other
    text dangles.
    """
    t = load_tables(spark, source_dir, REFERRAL_TABLES)
    parts = []
    for source, col, target, tcol in EDGES:
        key = whole_number(col) if col == "referral_reward_id" else F.col(col)
        per_key = t[source].groupBy(F.col(col).isNull().alias("_null"), key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        keys = _distinct_keys(t[target], tcol, "_match")
        joined = per_key.join(keys, F.col("_k") == F.col("_key"), "left")
        name = f"{source}.{col}->{target}.{tcol}"
        parts.append(
            joined.agg(
                F.lit(name).alias("edge"),
                F.coalesce(F.sum(F.when(F.col("_match").isNotNull(), F.col("_n"))), F.lit(0)).alias("matched_rows"),
                F.coalesce(F.sum(F.when(F.col("_match").isNull() & ~F.col("_null"), F.col("_n"))), F.lit(0)).alias(
                    "dangling_rows"
                ),
                F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts).select(
        "edge", *[F.col(c).cast("long").alias(c) for c in ("matched_rows", "dangling_rows", "null_rows")]
    )


def orphan_reward_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants in the reward log for referral ids that no referral carries."""
    logs = load_table(spark, source_dir, "user_referral_logs")
    refs = load_table(spark, source_dir, "user_referrals").select(F.col("referral_id").alias("user_referral_id"))
    grants = logs.filter(granted_flag()).join(refs, "user_referral_id", "left_anti")
    return grants.groupBy("user_referral_id").agg(
        F.count_distinct("id").alias("grant_events"),
        F.min("created_at").alias("first_granted_at"),
        F.max("created_at").alias("last_granted_at"),
    )


def shared_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments carried by two or more distinct referrals."""
    refs = load_table(spark, source_dir, "user_referrals").filter(F.col("transaction_id").isNotNull())
    payments = _distinct_keys(load_table(spark, source_dir, "paid_transactions"), "transaction_id", "in_transactions")
    shared = (
        refs.groupBy("transaction_id")
        .agg(
            F.count_distinct("referral_id").alias("referral_count"),
            F.min("referral_at").alias("first_referral_at"),
            F.max("referral_at").alias("last_referral_at"),
        )
        .filter(F.col("referral_count") >= 2)
    )
    out = shared.join(payments, F.col("transaction_id") == F.col("_key"), "left")
    return out.select(
        "transaction_id",
        "referral_count",
        "first_referral_at",
        "last_referral_at",
        F.coalesce(F.col("in_transactions"), F.lit(False)).alias("in_transactions"),
    )


def self_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referral rows whose referee phone is the referrer's own phone."""
    refs = load_table(spark, source_dir, "user_referrals")
    members = member_current(load_table(spark, source_dir, "user_logs")).select("user_id", "phone_number")
    j = refs.join(members, refs["referrer_id"] == members["user_id"], "inner")
    return j.filter(F.col("referee_phone") == F.col("phone_number")).select(
        "referral_id", "updated_at", "referrer_id", "referee_phone"
    )


def repeat_referees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referee phones referred by two or more different referrers."""
    refs = load_table(spark, source_dir, "user_referrals").filter(F.col("referee_phone").isNotNull())
    return (
        refs.groupBy("referee_phone")
        .agg(
            F.count_distinct("referrer_id").alias("referrer_count"),
            F.count_distinct("referral_id").alias("referral_count"),
            F.min("referral_at").alias("first_referral_at"),
            F.max("referral_at").alias("last_referral_at"),
        )
        .filter(F.col("referrer_count") >= 2)
    )


def duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment ids exported more than once: copies, distinct variants, statuses seen."""
    pt = load_table(spark, source_dir, "paid_transactions")
    row = F.struct(*[F.col(c) for c in pt.columns])
    return (
        pt.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(row).alias("variants"),
            F.sort_array(F.collect_set("transaction_status")).alias("statuses"),
        )
        .filter(F.col("copies") >= 2)
    )


def dangling_transaction_rewards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewarded referral rows whose transaction id points to no payment."""
    refs = load_table(spark, source_dir, "user_referrals").filter(F.col("transaction_id").isNotNull())
    payments = load_table(spark, source_dir, "paid_transactions").select("transaction_id")
    rewards = reward_days(load_table(spark, source_dir, "referral_rewards")).select(
        F.col("id").alias("_rid"), F.col("num_reward_days").alias("reward_days")
    )
    j = refs.join(payments, "transaction_id", "left_anti").join(
        rewards, whole_number("referral_reward_id") == F.col("_rid"), "inner"
    )
    return j.filter(F.col("reward_days") > 0).select("referral_id", "updated_at", "transaction_id", "reward_days")


def granted_but_invalid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid referral rows whose reward was nonetheless granted in the log."""
    j = judged_referrals(spark, source_dir)
    return j.filter(~F.col("is_business_logic_valid") & F.col("is_reward_granted")).select(
        *ROW_KEY, "reward_granted_at", "fraud_reason"
    )


REVIEW_SAMPLE = 20


def review_queue(spark: SparkSession, source_dir: str, per_reason: int = REVIEW_SAMPLE) -> DataFrame:
    """A reproducible review sample: the first rows per reason in referral order."""
    j = judged_referrals(spark, source_dir).filter(F.col("fraud_reason").isNotNull())
    w = Window.partitionBy("fraud_reason").orderBy(
        F.col("referral_id").asc(), F.col("updated_at").asc(), F.col("transaction_id").asc_nulls_first()
    )
    ranked = j.select("fraud_reason", *ROW_KEY).withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= per_reason).select("fraud_reason", "position", *ROW_KEY)


def late_log_rows(spark: SparkSession, source_dir: str, late_seconds: int = 24 * 3600) -> DataFrame:
    """Log events that arrived more than a day after later events had already arrived.

    Arrival order is ascending id; the greatest event time among smaller ids comes from
    a range-wise scan, not a single-partition window.
    """
    logs = load_table(spark, source_dir, "user_referral_logs").select("id", "user_referral_id", "created_at")
    scanned = prior_max(logs, "id", "created_at", "_seen")
    lateness = F.unix_micros(F.col("_seen")) - F.unix_micros(F.col("created_at"))
    late = scanned.filter(lateness > late_seconds * 1_000_000)
    # Rows sharing an id are copies, so whole-row distinct keeps one per id.
    return late.select(
        "id", "user_referral_id", "created_at", F.floor(lateness / 1_000_000).cast("long").alias("lateness_seconds")
    ).distinct()
