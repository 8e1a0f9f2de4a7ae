SELECT 'referral_states' AS table_name, count(*) AS source_rows, count(DISTINCT referral_id) AS stored_rows FROM user_referrals
UNION ALL
SELECT 'members', count(*), count(DISTINCT user_id) FROM user_logs
UNION ALL
SELECT 'reward_rollup', count(*), count(DISTINCT user_referral_id) FROM user_referral_logs
