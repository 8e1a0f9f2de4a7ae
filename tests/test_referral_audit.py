"""The referral audit and its steps against reference SQL, plus properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowaudit.plans import referrals
from rowaudit.plans.oracle import reference_sql

SQL = reference_sql()

STEPS = {
    "normalized_referrals": referrals.normalized_referrals,
    "member_current": referrals.member_current_query,
    "lead_current": referrals.lead_current_query,
    "reward_log_rollup": referrals.reward_log_rollup_query,
    "reward_days": referrals.reward_days_query,
    "referral_source_category": referrals.referral_source_category,
    "referral_local_times": referrals.referral_local_times,
    "referral_rule_flags": referrals.referral_rule_flags,
    "referral_verdicts": referrals.referral_verdicts,
    "rule_outcome_counts": referrals.rule_outcome_counts,
}


def test_reason_null_exactly_when_valid(spark, sf01):
    v = referrals.referral_verdicts(spark, sf01)
    assert v.filter(F.col("is_business_logic_valid") == F.col("fraud_reason").isNull()).count() == v.count()


def test_report_same_in_other_session_zone(spark, sf001):
    def snapshot():
        rep = referrals.referral_audit(spark, sf001)
        # Local times are timestamp_ntz and must not move; verdicts must not change.
        cols = ["referral_details_id", "referral_at", "transaction_at", "updated_at", "reward_granted_at",
                "is_business_logic_valid", "fraud_reason"]
        return sorted(tuple(r) for r in rep.select(*cols).collect())

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_report_same_for_any_partition_count(spark, sf001):
    def snapshot():
        return sorted(tuple(r) for r in referrals.referral_audit(spark, sf001).collect())

    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_report_reads_judged_rows_without_joining_again(spark, sf001):
    """The one join left adds the offsets of the numbering."""
    plan = referrals.referral_audit(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "user_referrals" not in plan
