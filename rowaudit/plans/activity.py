"""Activity over time: referrer velocity and bursts, log volume, snapshot histories,
status transitions, local-day counts, lead conversion and month-boundary cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.functions.text import title_case
from rowaudit.functions.time import DEFAULT_ZONE, local_wallclock, month_start, utc_date
from rowaudit.operators.lookup import Lookup, enrich
from rowaudit.operators.ordered import previous_in_key
from rowaudit.operators.sessions import gap_runs
from rowaudit.plans.referrals import (
    UNKNOWN,
    granted_flag,
    lead_current,
    member_current,
)
from rowaudit.sources.tables import load_table


def _referral_events(spark: SparkSession, source_dir: str, with_null_referrer: bool = False) -> DataFrame:
    """Distinct (referrer_id, referral_id, referral_at): later states and repeats once."""
    refs = load_table(spark, source_dir, "user_referrals").select("referrer_id", "referral_id", "referral_at")
    if not with_null_referrer:
        refs = refs.filter(F.col("referrer_id").isNotNull())
    return refs.distinct()


def referrer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime counts per referrer and whether it is a known member."""
    refs = load_table(spark, source_dir, "user_referrals").filter(F.col("referrer_id").isNotNull())
    known = (
        load_table(spark, source_dir, "user_logs")
        .select(F.col("user_id").alias("referrer_id"))
        .filter(F.col("referrer_id").isNotNull())
        .distinct()
        .withColumn("known_member", F.lit(True))
    )
    act = refs.groupBy("referrer_id").agg(
        F.count_distinct("referral_id").alias("referrals"),
        F.count_distinct("referee_phone").alias("referees"),
        F.min("referral_at").alias("first_referral_at"),
        F.max("referral_at").alias("last_referral_at"),
    )
    return act.join(known, "referrer_id", "left").withColumn(
        "known_member", F.coalesce(F.col("known_member"), F.lit(False))
    )


BURST_GAP_SECONDS = 30 * 60
BURST_MIN_REFERRALS = 3


def referral_bursts(
    spark: SparkSession, source_dir: str, gap_seconds: int = BURST_GAP_SECONDS, min_size: int = BURST_MIN_REFERRALS
) -> DataFrame:
    """Runs of referrals by one referrer, each within ``gap_seconds`` of the previous,
    with at least ``min_size`` referrals."""
    ev = _referral_events(spark, source_dir)
    runs = gap_runs(ev, "referrer_id", "referral_at", gap_seconds, "run")
    bursts = runs.groupBy("referrer_id", "run").agg(
        F.min("referral_at").alias("burst_start"),
        F.max("referral_at").alias("burst_end"),
        F.count_distinct("referral_id").alias("referrals"),
    )
    return bursts.filter(F.col("referrals") >= min_size).select("referrer_id", "burst_start", "burst_end", "referrals")


def referrer_rolling_7d(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Per referrer and UTC day with referrals: that day's referrals and the distinct
    referrals of the trailing seven days.

    Each referral is copied to the seven days whose window holds it and counted there,
    which keeps the distinct count exact and needs no per-referrer ordered window.
    """
    ev = _referral_events(spark, source_dir).withColumn("day", utc_date("referral_at"))
    daily = ev.groupBy("referrer_id", "day").agg(F.count_distinct("referral_id").alias("referrals_day"))
    spread = ev.select(
        "referrer_id", "referral_id", F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day")
    )
    window = spread.groupBy("referrer_id", "day").agg(F.count_distinct("referral_id").alias("referrals_7d"))
    return daily.join(window, ["referrer_id", "day"], "left").select("referrer_id", "day", "referrals_day", "referrals_7d")


def hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding the instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def hourly_counts(logs: DataFrame) -> DataFrame:
    """Events, grants and referrals per UTC hour; rows sharing an id count once."""
    events = logs.dropDuplicates(["id"]).withColumn("window_start", hour_start("created_at"))
    return events.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(granted_flag(), F.lit(False))).alias("grants"),
        F.count_distinct("user_referral_id").alias("referrals"),
    )


def hourly_grant_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reward-log events, grants and referrals per UTC hour of event time."""
    return hourly_counts(load_table(spark, source_dir, "user_referral_logs"))


# Member attributes whose changes between snapshots are reported, in this order.
SNAPSHOT_COLUMNS = ["name", "phone_number", "homeclub", "timezone_homeclub", "membership_expired_date", "is_deleted"]


def member_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive snapshots of a member (by id) that differ, and which columns changed."""
    ul = load_table(spark, source_dir, "user_logs").select("user_id", "id", *SNAPSHOT_COLUMNS)
    prev = previous_in_key(ul, "user_id", "id", SNAPSHOT_COLUMNS, prefix="_p_").filter(F.col("_p_id").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in SNAPSHOT_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return (
        prev.select("user_id", F.col("_p_id").alias("from_id"), F.col("id").alias("to_id"), changed.alias("changed"))
        .filter(F.size("changed") > 0)
    )


def lead_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lead: snapshots, first and last status by id, distinct statuses, time span."""
    ll = load_table(spark, source_dir, "lead_log")
    return ll.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("current_status", "id").alias("first_status"),
        F.max_by("current_status", "id").alias("last_status"),
        F.count_distinct("current_status").alias("distinct_statuses"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of status pairs over consecutive exported states of each referral."""
    states = (
        load_table(spark, source_dir, "user_referrals")
        .select("referral_id", "updated_at", "user_referral_status_id")
        .dropDuplicates(["referral_id", "updated_at"])
    )
    pairs = previous_in_key(states, "referral_id", "updated_at", ["user_referral_status_id"], prefix="_p_")
    pairs = pairs.filter(F.col("_p_updated_at").isNotNull()).select(
        F.col("_p_user_referral_status_id").alias("from_status_id"), F.col("user_referral_status_id").alias("to_status_id")
    )
    return pairs.groupBy("from_status_id", "to_status_id").agg(F.count(F.lit(1)).alias("transitions"))


def club_local_daily_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referrals per referrer club and the club's local calendar day."""
    ev = _referral_events(spark, source_dir, with_null_referrer=True)
    members = member_current(load_table(spark, source_dir, "user_logs")).select(
        F.col("user_id").alias("_uid"), "homeclub", "timezone_homeclub"
    )
    j = ev.join(members, F.col("referrer_id") == F.col("_uid"), "left")
    local_day = F.to_date(local_wallclock("referral_at", "timezone_homeclub", DEFAULT_ZONE))
    return (
        j.select(F.coalesce("homeclub", F.lit(UNKNOWN)).alias("club"), local_day.alias("local_day"), "referral_id")
        .groupBy("club", "local_day")
        .agg(F.count_distinct("referral_id").alias("referrals"))
    )


def lead_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referred leads per lead category, and how many became paying new members."""
    refs = load_table(spark, source_dir, "user_referrals").filter(F.col("referral_source") == "Lead")
    paid_new = (
        load_table(spark, source_dir, "paid_transactions")
        .filter((title_case("transaction_status") == "Paid") & (title_case("transaction_type") == "New"))
        .select(F.col("transaction_id").alias("_tid"))
        .distinct()
        .withColumn("_paid", F.lit(True))
    )
    per_lead = (
        refs.join(paid_new, F.col("transaction_id") == F.col("_tid"), "left")
        .groupBy(F.col("referee_id").alias("lead_id"))
        .agg(F.max(F.coalesce("_paid", F.lit(False))).alias("converted"))
    )
    leads = lead_current(load_table(spark, source_dir, "lead_log")).select("lead_id", "source_category")
    j = leads.join(per_lead, "lead_id", "inner")
    return j.groupBy(F.coalesce("source_category", F.lit(UNKNOWN)).alias("category")).agg(
        F.count_distinct("lead_id").alias("leads"),
        F.count_distinct(F.when(F.col("converted"), F.col("lead_id"))).alias("converted"),
    )


def month_boundary_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referral rows whose same-month test differs between UTC and local time."""
    refs = load_table(spark, source_dir, "user_referrals")
    members = member_current(load_table(spark, source_dir, "user_logs"))
    payments = load_table(spark, source_dir, "paid_transactions")
    d = enrich(
        refs,
        [
            Lookup(members, "referrer_id", "user_id", {"timezone_homeclub": "zone"}),
            Lookup(
                payments,
                "transaction_id",
                "transaction_id",
                {"transaction_at": "transaction_at", "timezone_transaction": "timezone_transaction"},
            ),
        ],
    )
    d = d.select(
        "referral_id",
        "updated_at",
        "transaction_id",
        "referral_at",
        "transaction_at",
        local_wallclock("referral_at", "zone", DEFAULT_ZONE).alias("referral_at_local"),
        local_wallclock("transaction_at", "timezone_transaction").alias("transaction_at_local"),
    ).filter(F.col("transaction_at_local").isNotNull())
    utc_same = month_start("referral_at") == month_start("transaction_at")
    local_same = F.trunc(F.to_date("referral_at_local"), "month") == F.trunc(F.to_date("transaction_at_local"), "month")
    out = d.select(
        "referral_id", "updated_at", "transaction_id", utc_same.alias("utc_same_month"), local_same.alias("local_same_month")
    )
    return out.filter(F.col("utc_same_month") != F.col("local_same_month"))
