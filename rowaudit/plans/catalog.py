"""Every batch query by name, for the command line and for tests."""

from __future__ import annotations

from rowaudit.plans import (
    activity,
    exports,
    fraud,
    history,
    insights,
    network,
    privacy,
    profiling,
    quality,
    referrals,
    reporting,
    rewards,
    state,
)
from rowaudit.streaming import grants, hourly, jobs

QUERIES = {
    # the audit and its steps
    "referral_audit": referrals.referral_audit,
    "referral_details": referrals.referral_details,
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
    # profiling
    "profile_all_tables": profiling.profile_all_tables,
    "approx_profile": profiling.approx_profile,
    "null_token_census": profiling.null_token_census,
    "flag_parse_audit": profiling.flag_parse_audit,
    # data quality
    "reference_integrity": quality.reference_integrity,
    "orphan_reward_grants": quality.orphan_reward_grants,
    "shared_transactions": quality.shared_transactions,
    "self_referrals": quality.self_referrals,
    "repeat_referees": quality.repeat_referees,
    "duplicate_transactions": quality.duplicate_transactions,
    "dangling_transaction_rewards": quality.dangling_transaction_rewards,
    "granted_but_invalid": quality.granted_but_invalid,
    "review_queue": quality.review_queue,
    "late_log_rows": quality.late_log_rows,
    "export_quarantine": exports.export_quarantine,
    "column_drift_monthly": exports.column_drift_monthly,
    "erase_deleted_members": privacy.erase_deleted_members,
    # rewards and history
    "reward_reconciliation": rewards.reward_reconciliation,
    "grant_wait_curve": rewards.grant_wait_curve,
    "reward_rule_blockers": rewards.reward_rule_blockers,
    "verdict_history": history.verdict_history,
    "lead_status_at_referral": history.lead_status_at_referral,
    # activity
    "referrer_activity": activity.referrer_activity,
    "referral_bursts": activity.referral_bursts,
    "referrer_rolling_7d": activity.referrer_rolling_7d,
    "hourly_grant_counts": activity.hourly_grant_counts,
    "member_snapshot_changes": activity.member_snapshot_changes,
    "lead_status_history": activity.lead_status_history,
    "status_transitions": activity.status_transitions,
    "club_local_daily_referrals": activity.club_local_daily_referrals,
    "lead_conversion": activity.lead_conversion,
    "month_boundary_referrals": activity.month_boundary_referrals,
    # reports
    "referrer_monthly_summary": reporting.referrer_monthly_summary,
    "club_monthly_summary": reporting.club_monthly_summary,
    "club_month_over_month": reporting.club_month_over_month,
    "fraud_reason_monthly": reporting.fraud_reason_monthly,
    "top_referrers_monthly": reporting.top_referrers_monthly,
    "source_funnel": reporting.source_funnel,
    "referral_cube": reporting.referral_cube,
    "status_pivot_by_club": reporting.status_pivot_by_club,
    "reward_cost_monthly": reporting.reward_cost_monthly,
    "grant_latency_stats": reporting.grant_latency_stats,
    "approx_grant_latency_quantiles": reporting.approx_grant_latency_quantiles,
    "approx_distinct_referees": reporting.approx_distinct_referees,
    "heavy_hitter_referrers": reporting.heavy_hitter_referrers,
    # referral network
    "referral_graph_components": network.referral_graph_components,
    "referral_generations": network.referral_generations,
    "referrer_influence_rank": network.referrer_influence_rank,
    "fraud_network_cases": fraud.fraud_network_cases,
    "referral_rings": fraud.referral_rings,
    "referral_phone_cores": fraud.referral_phone_cores,
    # keyed state and streams
    "latest_referral_state": state.latest_referral_state,
    "member_dimension_upsert": state.member_dimension_upsert,
    "compact_keyed_tables": state.compact_keyed_tables,
    "stream_reward_rollup": jobs.stream_reward_rollup,
    "stream_latest_referral_state": jobs.stream_latest_referral_state,
    "stream_hourly_grants": hourly.stream_hourly_grants,
    "stream_payment_grants": grants.stream_payment_grants,
    "stream_overdue_rewards": grants.stream_overdue_rewards,
    "referrer_anomaly_score": insights.referrer_anomaly_score,
    "reward_demand_forecast": insights.reward_demand_forecast,
}
