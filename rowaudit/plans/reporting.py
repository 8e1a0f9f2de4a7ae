"""Reports over the judged referral rows: monthly summaries per referrer and club,
reasons over time, top referrers, funnel, cube and pivot, reward cost and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.functions.time import month_start
from rowaudit.operators.quantiles import value_at_rank
from rowaudit.plans.referrals import FAILED, PENDING, SUCCESSFUL, UNKNOWN, judged_referrals
from rowaudit.session import ensure_checkpoint_dir
from rowaudit.sources.tables import load_table


def _judged(spark: SparkSession, source_dir: str) -> DataFrame:
    j = judged_referrals(spark, source_dir)
    return j.withColumns({"month": month_start("referral_at"), "club": F.col("referrer_homeclub")})


def _sum_if(cond, value) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("long")


def referrer_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per referrer and UTC month: rows, referrals, valid rows, fully valid rewarded rows
    and their reward days."""
    j = _judged(spark, source_dir).filter(F.col("referrer_id").isNotNull())
    return j.groupBy("referrer_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("referral_id").alias("referrals"),
        F.count_if("is_business_logic_valid").alias("valid_rows"),
        F.count_if("v1").alias("rewarded_valid_rows"),
        _sum_if(F.col("v1"), F.col("num_reward_days")).alias("reward_days"),
    )


def club_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per referrer home club and UTC month: volume, validity and reward-day liability."""
    j = _judged(spark, source_dir)
    return j.groupBy("club", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_business_logic_valid").alias("valid_rows"),
        F.count_if(~F.col("is_business_logic_valid")).alias("invalid_rows"),
        _sum_if(F.col("v1"), F.col("num_reward_days")).alias("reward_days_valid"),
        _sum_if(~F.col("is_business_logic_valid"), F.col("num_reward_days")).alias("reward_days_invalid"),
    )


def club_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each club-month's rows next to the same club's previous calendar month."""
    cur = club_monthly_summary(spark, source_dir).select("club", "month", "rows")
    prev = cur.select(
        F.col("club").alias("_club"), F.add_months("month", 1).alias("_month"), F.col("rows").alias("prev_rows")
    )
    j = cur.join(prev, (F.col("club") == F.col("_club")) & (F.col("month") == F.col("_month")), "left")
    return j.select("club", "month", "rows", "prev_rows", (F.col("rows") - F.col("prev_rows")).alias("change"))


def fraud_reason_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid rows per UTC month and reason, and their share of the month's rows."""
    j = _judged(spark, source_dir)
    by_reason = j.groupBy("month", "fraud_reason").agg(F.count(F.lit(1)).alias("rows"))
    # One row per month and reason (a handful of reasons): the month total is a small window.
    total = F.sum("rows").over(Window.partitionBy("month"))
    return (
        by_reason.withColumn("share", F.col("rows") / total)
        .filter(F.col("fraud_reason").isNotNull())
        .select("month", "fraud_reason", "rows", "share")
    )


TOP_REFERRERS = 10


def top_referrers_monthly(spark: SparkSession, source_dir: str, top: int = TOP_REFERRERS) -> DataFrame:
    """The referrers with the most valid rows in each UTC month."""
    j = _judged(spark, source_dir).filter(F.col("referrer_id").isNotNull())
    per = (
        j.groupBy("month", "referrer_id")
        .agg(F.count_if("is_business_logic_valid").alias("valid_rows"))
        .filter(F.col("valid_rows") > 0)
    )
    w = Window.partitionBy("month").orderBy(F.col("valid_rows").desc(), F.col("referrer_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("month", "rank", "referrer_id", "valid_rows")
    )


def source_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source category: rows, with a transaction id, paid, granted, valid."""
    j = _judged(spark, source_dir)
    return j.groupBy("referral_source_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_id").isNotNull()).alias("with_transaction_id"),
        F.count_if(F.col("transaction_status") == "Paid").alias("paid"),
        F.count_if("is_reward_granted").alias("granted"),
        F.count_if("is_business_logic_valid").alias("valid"),
    )


def referral_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and valid rows for every subset of club, source category and status."""
    j = _judged(spark, source_dir).select(
        "club", F.col("referral_source_category").alias("source_category"), "referral_status", "is_business_logic_valid"
    )
    return j.cube("club", "source_category", "referral_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_business_logic_valid").alias("valid_rows")
    )


# Status columns of the pivot, in display order.
PIVOT_STATUSES = [(PENDING, "menunggu"), (SUCCESSFUL, "berhasil"), (FAILED, "tidak_berhasil"), (UNKNOWN, "unknown")]


def status_pivot_by_club(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per club with a count column per referral status."""
    j = _judged(spark, source_dir)
    p = j.groupBy("club").pivot("referral_status", [s for s, _ in PIVOT_STATUSES]).count()
    return p.select(
        "club",
        *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("long").alias(name) for s, name in PIVOT_STATUSES],
        sum(F.coalesce(F.col(f"`{s}`"), F.lit(0)) for s, _ in PIVOT_STATUSES).cast("long").alias("total"),
    )


def reward_cost_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reward days granted per UTC month of grant, split by the audit's verdict."""
    j = _judged(spark, source_dir).filter(F.col("is_reward_granted"))
    per = j.groupBy("referral_id").agg(
        F.max("num_reward_days").alias("days"),
        F.max("is_business_logic_valid").alias("valid"),
        F.max("reward_granted_at").alias("reward_granted_at"),
    )
    return per.groupBy(month_start("reward_granted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("granted"),
        _sum_if(F.col("valid"), F.col("days")).alias("days_valid"),
        _sum_if(~F.col("valid"), F.col("days")).alias("days_invalid"),
    )


def _latencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-to-grant latency per judged row with a payment and a grant (microseconds)."""
    j = _judged(spark, source_dir).filter(F.col("transaction_at").isNotNull() & F.col("is_reward_granted"))
    return j.select(
        "club", (F.unix_micros("reward_granted_at") - F.unix_micros("transaction_at")).alias("latency_us")
    )


HOUR_US = 3600 * 1_000_000


def grant_latency_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact min, max, mean and lower median of payment-to-grant hours per club.

    The latencies (two narrow columns) are read several times by the rank search, so
    they are checkpointed once instead of re-running the audit joins each time.
    """
    ensure_checkpoint_dir(spark)
    lat = _latencies(spark, source_dir).checkpoint(eager=True)
    stats = lat.groupBy("club").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("latency_us") / HOUR_US).alias("min_hours"),
        (F.max("latency_us") / HOUR_US).alias("max_hours"),
        # An exact decimal sum cannot overflow; the mean is taken in double precision.
        (F.sum(F.col("latency_us").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / HOUR_US).alias(
            "mean_hours"
        ),
    )
    ranked = lat.join(stats.select("club", F.ceil(F.col("n") / 2).alias("_k")), "club")
    median = value_at_rank(ranked, ["club"], "latency_us", "_k")
    return stats.join(median, "club", "left").select(
        "club", "n", "min_hours", "max_hours", "mean_hours", (F.col("latency_us") / HOUR_US).alias("median_hours")
    )


def approx_grant_latency_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of payment-to-grant hours per club from a bounded-size sketch."""
    lat = _latencies(spark, source_dir)
    q = F.percentile_approx("latency_us", [0.5, 0.9, 0.99], accuracy)
    out = lat.groupBy("club").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "club", "n", *[(F.col("_q")[i] / HOUR_US).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def sketched_referees(refs: DataFrame, referrers: DataFrame) -> DataFrame:
    """(referrer_id, _est): a sketched count of distinct referee phones of the given referrers."""
    rows = refs.join(referrers.select("referrer_id"), "referrer_id", "left_semi")
    return rows.groupBy("referrer_id").agg(F.approx_count_distinct("referee_phone", 0.01).alias("_est"))


def approx_distinct_referees(spark: SparkSession, source_dir: str, exact_below: int = 100) -> DataFrame:
    """Per referrer: rows, and a sketched count of distinct referee phones.

    A HyperLogLog++ sketch (about 1% error) takes some kilobytes, so only referrers with many
    rows get one.  The others, and those whose estimate is small, are counted exactly, which is
    cheap because their groups are small.
    """
    refs = load_table(spark, source_dir, "user_referrals").filter(F.col("referrer_id").isNotNull())
    rows = refs.groupBy("referrer_id").agg(F.count(F.lit(1)).alias("referral_rows"))
    est = sketched_referees(refs, rows.filter(F.col("referral_rows") >= 2 * exact_below))
    est = est.filter(F.col("_est") >= 2 * exact_below)
    exact = (
        refs.join(est, "referrer_id", "left_anti")
        .groupBy("referrer_id")
        .agg(F.count_distinct("referee_phone").alias("_exact"))
    )
    return rows.join(est, "referrer_id", "left").join(exact, "referrer_id", "left").select(
        "referrer_id", "referral_rows", F.coalesce("_exact", "_est").cast("long").alias("approx_referees")
    )


def heavy_hitter_referrers(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Referrers holding at least ``share`` of the rows with a referrer, with exact counts."""
    refs = load_table(spark, source_dir, "user_referrals").filter(F.col("referrer_id").isNotNull())
    total = refs.agg(F.count(F.lit(1))).scalar()
    counts = refs.groupBy("referrer_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") >= share * total)
