WITH rw AS (
  SELECT id,
         CASE WHEN trim(reward_value, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE reward_value END AS reward_value,
         created_at,
         reward_type
  FROM referral_rewards
),
rewards AS (
  SELECT id, reward_value,
         CAST(NULLIF(regexp_extract(reward_value, '([0-9]+)', 1), '') AS HUGEINT) AS big_days
  FROM rw
),
reward_days AS (
  SELECT id, reward_value,
         CASE WHEN big_days <= 2147483647 THEN CAST(big_days AS INTEGER) END AS num_reward_days
  FROM rewards
)
SELECT * FROM reward_days
