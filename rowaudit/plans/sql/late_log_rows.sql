WITH rl AS (
  SELECT id,
         CASE WHEN trim(user_referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_referral_id END AS user_referral_id,
         CASE WHEN trim(source_transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_transaction_id END AS source_transaction_id,
         created_at,
         CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END AS is_reward_granted
  FROM user_referral_logs
),
d AS (SELECT DISTINCT id, user_referral_id, created_at FROM rl),
s AS (SELECT d.*, max(created_at) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d)
SELECT id, user_referral_id, created_at, CAST((epoch_us(seen) - epoch_us(created_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM s WHERE epoch_us(seen) - epoch_us(created_at) > 86400000000
