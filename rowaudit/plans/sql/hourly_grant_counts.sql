WITH rl AS (
  SELECT id,
         CASE WHEN trim(user_referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_referral_id END AS user_referral_id,
         CASE WHEN trim(source_transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_transaction_id END AS source_transaction_id,
         created_at,
         CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END AS is_reward_granted
  FROM user_referral_logs
),
d AS (SELECT DISTINCT ON (id) * FROM rl)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS window_start, CAST(count(DISTINCT id) AS BIGINT) AS events,
       CAST(count(DISTINCT id) FILTER (WHERE upper(is_reward_granted) = 'TRUE') AS BIGINT) AS grants,
       CAST(count(DISTINCT user_referral_id) AS BIGINT) AS referrals
FROM d GROUP BY 1
