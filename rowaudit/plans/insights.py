"""Scores and forecasts learned from the referral history.

Both use only built-in aggregates: population statistics come from bounded-size
sketches, and per-group series are short (one row per club and month).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.functions.time import month_start
from rowaudit.operators.sessions import gap_runs
from rowaudit.plans.referrals import judged_referrals, member_current
from rowaudit.session import ensure_checkpoint_dir
from rowaudit.sources.tables import load_table

# Per-referrer behaviour features scored against the population of referrers.
ANOMALY_FEATURES = ["referrals", "invalid_share", "self_phone_share", "shared_phone_share", "burst_referrals", "night_share"]


def referrer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, rule outcomes, phones and timing per referrer."""
    j = judged_referrals(spark, source_dir).filter(F.col("referrer_id").isNotNull())
    members = member_current(load_table(spark, source_dir, "user_logs")).select(
        F.col("user_id").alias("referrer_id"), F.col("phone_number").alias("_own_phone")
    )
    # Phones referred by more than one referrer.
    refs = load_table(spark, source_dir, "user_referrals").filter(F.col("referrer_id").isNotNull())
    shared = (
        refs.filter(F.col("referee_phone").isNotNull())
        .groupBy("referee_phone")
        .agg(F.count_distinct("referrer_id").alias("_n"))
        .filter(F.col("_n") > 1)
        .select("referee_phone", F.lit(True).alias("_shared"))
    )
    j = j.join(members, "referrer_id", "left").join(shared, "referee_phone", "left")
    local_hour = F.hour("referral_at_local")
    base = j.groupBy("referrer_id").agg(
        F.count_distinct("referral_id").alias("referrals"),
        F.avg(F.when(F.col("is_business_logic_valid"), 0.0).otherwise(1.0)).alias("invalid_share"),
        F.avg(F.when(F.col("referee_phone") == F.col("_own_phone"), 1.0).otherwise(0.0)).alias("self_phone_share"),
        F.avg(F.when(F.col("_shared"), 1.0).otherwise(0.0)).alias("shared_phone_share"),
        F.avg(F.when((local_hour < 6) | (local_hour >= 23), 1.0).otherwise(0.0)).alias("night_share"),
    )
    events = refs.select("referrer_id", "referral_id", "referral_at").distinct()
    runs = gap_runs(events, "referrer_id", "referral_at", 30 * 60, "run")
    burst = (
        runs.groupBy("referrer_id", "run")
        .agg(F.count_distinct("referral_id").alias("_size"))
        .filter(F.col("_size") >= 3)
        .groupBy("referrer_id")
        .agg(F.sum("_size").alias("burst_referrals"))
    )
    return base.join(burst, "referrer_id", "left").fillna(0, subset=["burst_referrals"])


def referrer_anomaly_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unusual each referrer is: the largest robust z-score of its features.

    The median and median absolute deviation of each feature over all referrers are
    learned with bounded-size quantile sketches (one row of statistics).
    """
    ensure_checkpoint_dir(spark)
    feats = referrer_features(spark, source_dir).checkpoint(eager=True)
    # Population statistics are one row of numbers, read back and used as literals.
    med = feats.agg(*[F.percentile_approx(c, 0.5, 10000).cast("double").alias(c) for c in ANOMALY_FEATURES]).first()
    x = feats.withColumns({f"_m_{c}": F.lit(med[c]).cast("double") for c in ANOMALY_FEATURES})
    dev = x.agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"_m_{c}")), 0.5, 10000).alias(f"_d_{c}") for c in ANOMALY_FEATURES],
        *[F.avg(F.abs(F.col(c) - F.col(f"_m_{c}"))).alias(f"_a_{c}") for c in ANOMALY_FEATURES],
    ).first()
    x = x.withColumns({k: F.lit(dev[k]).cast("double") for k in dev.asDict()})
    # 1.4826 * MAD estimates the standard deviation of normal data; when most referrers
    # share one value the MAD is 0 and the mean absolute deviation (times 1.2533) stands in.
    z = {
        f"z_{c}": F.abs(F.col(c) - F.col(f"_m_{c}"))
        / F.greatest(F.col(f"_d_{c}") * 1.4826, F.col(f"_a_{c}") * 1.2533, F.lit(1e-9))
        for c in ANOMALY_FEATURES
    }
    x = x.withColumns(z)
    score = reduce(lambda a, b: F.greatest(a, b), [F.col(k) for k in z])
    return x.select("referrer_id", *ANOMALY_FEATURES, score.alias("anomaly_score"))


def trend_forecast(monthly: DataFrame, group: str, value: str) -> DataFrame:
    """Forecast ``value`` of every group for the month after the last one of all groups.

    ``monthly`` has one row per group and month (a ``month`` date column); a group's months
    without a row, from its first month to the common last one, count as 0.  The forecast is
    the least-squares line through the whole series, never below 0, or the value itself after
    a single month.  Missing months add nothing to the sums, so no rows are made for them.
    """
    last = monthly.agg(F.max("month")).scalar()
    first = monthly.groupBy(group).agg(F.min("month").alias("first_month"))
    y = F.col(value).cast("double")
    age = F.months_between("month", "first_month")
    sums = (
        monthly.join(first.withColumnRenamed(group, "_group"), F.col(group).eqNullSafe(F.col("_group")))
        .groupBy(group, "first_month")
        .agg(F.sum(y).alias("_y"), F.sum(y * age).alias("_ty"))
        .withColumn("last_month", last)
        .withColumn("history_months", (F.months_between("last_month", "first_month") + 1).cast("long"))
    )
    n = F.col("history_months").cast("double")
    t, tt = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("_ty") - t * F.col("_y")) / (n * tt - t * t)).otherwise(0.0)
    return sums.select(
        group,
        F.add_months("last_month", 1).alias("month"),
        "history_months",
        (F.col("_y") / n).alias("mean_days"),
        F.greatest(F.col("_y") / n + slope * (n + 1) / 2, F.lit(0.0)).alias("forecast_days"),
    )


def reward_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reward days each club will grant in the month after the last grant of any club."""
    j = judged_referrals(spark, source_dir).filter(F.col("is_reward_granted"))
    per = j.groupBy("referral_id").agg(
        F.max("num_reward_days").alias("days"),
        F.max("reward_granted_at").alias("granted_at"),
        # A referral's states may name different referrers; take one club deterministically.
        F.max("referrer_homeclub").alias("club"),
    )
    monthly = per.filter(F.col("granted_at").isNotNull()).groupBy("club", month_start("granted_at").alias("month"))
    return trend_forecast(monthly.agg(F.sum("days").alias("days")), "club", "days")
