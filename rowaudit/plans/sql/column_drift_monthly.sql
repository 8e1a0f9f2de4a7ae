WITH r AS (
  SELECT referral_at,
         CASE WHEN trim(referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_id END AS referral_id,
         CASE WHEN trim(referee_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_id END AS referee_id,
         CASE WHEN trim(referee_name, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_name END AS referee_name,
         CASE WHEN trim(referee_phone, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_phone END AS referee_phone,
         CASE WHEN trim(referral_reward_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_reward_id END AS referral_reward_id,
         CASE WHEN trim(referral_source, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_source END AS referral_source,
         CASE WHEN trim(referrer_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referrer_id END AS referrer_id,
         CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END AS transaction_id,
         updated_at,
         user_referral_status_id
  FROM user_referrals
),
ul AS (
  SELECT id,
         CASE WHEN trim(user_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_id END AS user_id,
         CASE WHEN trim(name, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE name END AS name,
         CASE WHEN trim(phone_number, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE phone_number END AS phone_number,
         CASE WHEN trim(homeclub, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE homeclub END AS homeclub,
         CASE WHEN trim(timezone_homeclub, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_homeclub END AS timezone_homeclub,
         membership_expired_date,
         CASE WHEN trim(is_deleted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_deleted END AS is_deleted
  FROM user_logs
),
ll AS (
  SELECT id,
         CASE WHEN trim(lead_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE lead_id END AS lead_id,
         CASE WHEN trim(source_category, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_category END AS source_category,
         created_at,
         CASE WHEN trim(preferred_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE preferred_location END AS preferred_location,
         CASE WHEN trim(timezone_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_location END AS timezone_location,
         CASE WHEN trim(current_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE current_status END AS current_status
  FROM lead_log
),
pt AS (
  SELECT CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END AS transaction_id,
         CASE WHEN trim(transaction_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_status END AS transaction_status,
         transaction_at,
         CASE WHEN trim(transaction_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_location END AS transaction_location,
         CASE WHEN trim(timezone_transaction, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_transaction END AS timezone_transaction,
         CASE WHEN trim(transaction_type, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_type END AS transaction_type
  FROM paid_transactions
),
rl AS (
  SELECT id,
         CASE WHEN trim(user_referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_referral_id END AS user_referral_id,
         CASE WHEN trim(source_transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_transaction_id END AS source_transaction_id,
         created_at,
         CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END AS is_reward_granted
  FROM user_referral_logs
),
st AS (
  SELECT id,
         CASE WHEN trim(description, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE description END AS description,
         created_at
  FROM user_referral_statuses
),
rw AS (
  SELECT id,
         CASE WHEN trim(reward_value, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE reward_value END AS reward_value,
         created_at,
         reward_type
  FROM referral_rewards
),
cells AS (
  SELECT 'user_referrals' AS table_name, 'referral_id' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(referral_id AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'user_referrals' AS table_name, 'referee_id' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(referee_id AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'user_referrals' AS table_name, 'referee_name' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(referee_name AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'user_referrals' AS table_name, 'referee_phone' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(referee_phone AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'user_referrals' AS table_name, 'referral_reward_id' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(referral_reward_id AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'user_referrals' AS table_name, 'referral_source' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(referral_source AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'user_referrals' AS table_name, 'referrer_id' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(referrer_id AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'user_referrals' AS table_name, 'transaction_id' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(transaction_id AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'user_referrals' AS table_name, 'user_referral_status_id' AS column_name, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, CAST(user_referral_status_id AS VARCHAR) AS value FROM r
  UNION ALL
  SELECT 'lead_log' AS table_name, 'id' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(id AS VARCHAR) AS value FROM ll
  UNION ALL
  SELECT 'lead_log' AS table_name, 'lead_id' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(lead_id AS VARCHAR) AS value FROM ll
  UNION ALL
  SELECT 'lead_log' AS table_name, 'source_category' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(source_category AS VARCHAR) AS value FROM ll
  UNION ALL
  SELECT 'lead_log' AS table_name, 'preferred_location' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(preferred_location AS VARCHAR) AS value FROM ll
  UNION ALL
  SELECT 'lead_log' AS table_name, 'timezone_location' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(timezone_location AS VARCHAR) AS value FROM ll
  UNION ALL
  SELECT 'lead_log' AS table_name, 'current_status' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(current_status AS VARCHAR) AS value FROM ll
  UNION ALL
  SELECT 'paid_transactions' AS table_name, 'transaction_id' AS column_name, CAST(date_trunc('month', timezone('UTC', transaction_at)) AS DATE) AS month, CAST(transaction_id AS VARCHAR) AS value FROM pt
  UNION ALL
  SELECT 'paid_transactions' AS table_name, 'transaction_status' AS column_name, CAST(date_trunc('month', timezone('UTC', transaction_at)) AS DATE) AS month, CAST(transaction_status AS VARCHAR) AS value FROM pt
  UNION ALL
  SELECT 'paid_transactions' AS table_name, 'transaction_location' AS column_name, CAST(date_trunc('month', timezone('UTC', transaction_at)) AS DATE) AS month, CAST(transaction_location AS VARCHAR) AS value FROM pt
  UNION ALL
  SELECT 'paid_transactions' AS table_name, 'timezone_transaction' AS column_name, CAST(date_trunc('month', timezone('UTC', transaction_at)) AS DATE) AS month, CAST(timezone_transaction AS VARCHAR) AS value FROM pt
  UNION ALL
  SELECT 'paid_transactions' AS table_name, 'transaction_type' AS column_name, CAST(date_trunc('month', timezone('UTC', transaction_at)) AS DATE) AS month, CAST(transaction_type AS VARCHAR) AS value FROM pt
  UNION ALL
  SELECT 'user_referral_logs' AS table_name, 'id' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(id AS VARCHAR) AS value FROM rl
  UNION ALL
  SELECT 'user_referral_logs' AS table_name, 'user_referral_id' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(user_referral_id AS VARCHAR) AS value FROM rl
  UNION ALL
  SELECT 'user_referral_logs' AS table_name, 'source_transaction_id' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(source_transaction_id AS VARCHAR) AS value FROM rl
  UNION ALL
  SELECT 'user_referral_logs' AS table_name, 'is_reward_granted' AS column_name, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(is_reward_granted AS VARCHAR) AS value FROM rl
),
months AS (SELECT table_name, column_name, month, count(*) AS n FROM cells GROUP BY ALL),
shares AS (
  SELECT c.table_name, c.column_name, c.month, value, count(*) / any_value(m.n) AS share
  FROM cells c JOIN months m USING (table_name, column_name, month)
  GROUP BY c.table_name, c.column_name, c.month, value
),
firsts AS (
  SELECT table_name, column_name, month, count(*) AS new_values
  FROM (SELECT table_name, column_name, value, min(month) AS month FROM cells WHERE value IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
changes AS (
  SELECT table_name, column_name, month, value, sum(share) AS change
  FROM (SELECT * FROM shares
        UNION ALL SELECT table_name, column_name, CAST(month + INTERVAL 1 MONTH AS DATE), value, -share FROM shares)
  GROUP BY ALL
),
moved AS (SELECT table_name, column_name, month, sum(abs(change)) / 2 AS drift FROM changes GROUP BY ALL),
missing AS (SELECT table_name, column_name, month, share FROM shares WHERE value IS NULL)
SELECT m.table_name, m.column_name, m.month, m.n AS rows, coalesce(s.share, 0) AS null_share,
       coalesce(f.new_values, 0) AS new_values, CASE WHEN p.n IS NOT NULL THEN v.drift END AS drift
FROM months m
JOIN moved v USING (table_name, column_name, month)
LEFT JOIN firsts f USING (table_name, column_name, month)
LEFT JOIN missing s USING (table_name, column_name, month)
LEFT JOIN months p ON p.table_name = m.table_name AND p.column_name = m.column_name
                  AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
