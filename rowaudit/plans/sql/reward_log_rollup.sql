WITH rl AS (
  SELECT id,
         CASE WHEN trim(user_referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_referral_id END AS user_referral_id,
         CASE WHEN trim(source_transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_transaction_id END AS source_transaction_id,
         created_at,
         CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END AS is_reward_granted
  FROM user_referral_logs
),
rollup AS (
  SELECT user_referral_id,
         max(upper(is_reward_granted) = 'TRUE') AS is_reward_granted,
         max(CASE WHEN upper(is_reward_granted) = 'TRUE' THEN created_at END) AS reward_granted_at,
         max(CASE WHEN upper(is_reward_granted) = 'TRUE' THEN source_transaction_id END) AS source_transaction_id
  FROM rl GROUP BY user_referral_id
)
SELECT * FROM rollup
