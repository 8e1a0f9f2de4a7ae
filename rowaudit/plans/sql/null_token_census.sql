WITH k AS (
SELECT 'user_referrals' AS table_name, 'referral_id' AS column_name,
       CASE WHEN referral_id IS NULL THEN 'SQL' WHEN trim(referral_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(referral_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(referral_id, ' ') END AS kind
FROM user_referrals
UNION ALL
SELECT 'user_referrals' AS table_name, 'referee_id' AS column_name,
       CASE WHEN referee_id IS NULL THEN 'SQL' WHEN trim(referee_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(referee_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(referee_id, ' ') END AS kind
FROM user_referrals
UNION ALL
SELECT 'user_referrals' AS table_name, 'referee_name' AS column_name,
       CASE WHEN referee_name IS NULL THEN 'SQL' WHEN trim(referee_name, ' ') = '' THEN 'EMPTY'
            WHEN trim(referee_name, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(referee_name, ' ') END AS kind
FROM user_referrals
UNION ALL
SELECT 'user_referrals' AS table_name, 'referee_phone' AS column_name,
       CASE WHEN referee_phone IS NULL THEN 'SQL' WHEN trim(referee_phone, ' ') = '' THEN 'EMPTY'
            WHEN trim(referee_phone, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(referee_phone, ' ') END AS kind
FROM user_referrals
UNION ALL
SELECT 'user_referrals' AS table_name, 'referral_reward_id' AS column_name,
       CASE WHEN referral_reward_id IS NULL THEN 'SQL' WHEN trim(referral_reward_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(referral_reward_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(referral_reward_id, ' ') END AS kind
FROM user_referrals
UNION ALL
SELECT 'user_referrals' AS table_name, 'referral_source' AS column_name,
       CASE WHEN referral_source IS NULL THEN 'SQL' WHEN trim(referral_source, ' ') = '' THEN 'EMPTY'
            WHEN trim(referral_source, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(referral_source, ' ') END AS kind
FROM user_referrals
UNION ALL
SELECT 'user_referrals' AS table_name, 'referrer_id' AS column_name,
       CASE WHEN referrer_id IS NULL THEN 'SQL' WHEN trim(referrer_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(referrer_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(referrer_id, ' ') END AS kind
FROM user_referrals
UNION ALL
SELECT 'user_referrals' AS table_name, 'transaction_id' AS column_name,
       CASE WHEN transaction_id IS NULL THEN 'SQL' WHEN trim(transaction_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(transaction_id, ' ') END AS kind
FROM user_referrals
UNION ALL
SELECT 'user_logs' AS table_name, 'user_id' AS column_name,
       CASE WHEN user_id IS NULL THEN 'SQL' WHEN trim(user_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(user_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(user_id, ' ') END AS kind
FROM user_logs
UNION ALL
SELECT 'user_logs' AS table_name, 'name' AS column_name,
       CASE WHEN name IS NULL THEN 'SQL' WHEN trim(name, ' ') = '' THEN 'EMPTY'
            WHEN trim(name, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(name, ' ') END AS kind
FROM user_logs
UNION ALL
SELECT 'user_logs' AS table_name, 'phone_number' AS column_name,
       CASE WHEN phone_number IS NULL THEN 'SQL' WHEN trim(phone_number, ' ') = '' THEN 'EMPTY'
            WHEN trim(phone_number, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(phone_number, ' ') END AS kind
FROM user_logs
UNION ALL
SELECT 'user_logs' AS table_name, 'homeclub' AS column_name,
       CASE WHEN homeclub IS NULL THEN 'SQL' WHEN trim(homeclub, ' ') = '' THEN 'EMPTY'
            WHEN trim(homeclub, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(homeclub, ' ') END AS kind
FROM user_logs
UNION ALL
SELECT 'user_logs' AS table_name, 'timezone_homeclub' AS column_name,
       CASE WHEN timezone_homeclub IS NULL THEN 'SQL' WHEN trim(timezone_homeclub, ' ') = '' THEN 'EMPTY'
            WHEN trim(timezone_homeclub, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(timezone_homeclub, ' ') END AS kind
FROM user_logs
UNION ALL
SELECT 'user_logs' AS table_name, 'is_deleted' AS column_name,
       CASE WHEN is_deleted IS NULL THEN 'SQL' WHEN trim(is_deleted, ' ') = '' THEN 'EMPTY'
            WHEN trim(is_deleted, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(is_deleted, ' ') END AS kind
FROM user_logs
UNION ALL
SELECT 'lead_log' AS table_name, 'lead_id' AS column_name,
       CASE WHEN lead_id IS NULL THEN 'SQL' WHEN trim(lead_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(lead_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(lead_id, ' ') END AS kind
FROM lead_log
UNION ALL
SELECT 'lead_log' AS table_name, 'source_category' AS column_name,
       CASE WHEN source_category IS NULL THEN 'SQL' WHEN trim(source_category, ' ') = '' THEN 'EMPTY'
            WHEN trim(source_category, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(source_category, ' ') END AS kind
FROM lead_log
UNION ALL
SELECT 'lead_log' AS table_name, 'preferred_location' AS column_name,
       CASE WHEN preferred_location IS NULL THEN 'SQL' WHEN trim(preferred_location, ' ') = '' THEN 'EMPTY'
            WHEN trim(preferred_location, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(preferred_location, ' ') END AS kind
FROM lead_log
UNION ALL
SELECT 'lead_log' AS table_name, 'timezone_location' AS column_name,
       CASE WHEN timezone_location IS NULL THEN 'SQL' WHEN trim(timezone_location, ' ') = '' THEN 'EMPTY'
            WHEN trim(timezone_location, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(timezone_location, ' ') END AS kind
FROM lead_log
UNION ALL
SELECT 'lead_log' AS table_name, 'current_status' AS column_name,
       CASE WHEN current_status IS NULL THEN 'SQL' WHEN trim(current_status, ' ') = '' THEN 'EMPTY'
            WHEN trim(current_status, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(current_status, ' ') END AS kind
FROM lead_log
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_id' AS column_name,
       CASE WHEN transaction_id IS NULL THEN 'SQL' WHEN trim(transaction_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(transaction_id, ' ') END AS kind
FROM paid_transactions
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_status' AS column_name,
       CASE WHEN transaction_status IS NULL THEN 'SQL' WHEN trim(transaction_status, ' ') = '' THEN 'EMPTY'
            WHEN trim(transaction_status, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(transaction_status, ' ') END AS kind
FROM paid_transactions
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_location' AS column_name,
       CASE WHEN transaction_location IS NULL THEN 'SQL' WHEN trim(transaction_location, ' ') = '' THEN 'EMPTY'
            WHEN trim(transaction_location, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(transaction_location, ' ') END AS kind
FROM paid_transactions
UNION ALL
SELECT 'paid_transactions' AS table_name, 'timezone_transaction' AS column_name,
       CASE WHEN timezone_transaction IS NULL THEN 'SQL' WHEN trim(timezone_transaction, ' ') = '' THEN 'EMPTY'
            WHEN trim(timezone_transaction, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(timezone_transaction, ' ') END AS kind
FROM paid_transactions
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_type' AS column_name,
       CASE WHEN transaction_type IS NULL THEN 'SQL' WHEN trim(transaction_type, ' ') = '' THEN 'EMPTY'
            WHEN trim(transaction_type, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(transaction_type, ' ') END AS kind
FROM paid_transactions
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'user_referral_id' AS column_name,
       CASE WHEN user_referral_id IS NULL THEN 'SQL' WHEN trim(user_referral_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(user_referral_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(user_referral_id, ' ') END AS kind
FROM user_referral_logs
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'source_transaction_id' AS column_name,
       CASE WHEN source_transaction_id IS NULL THEN 'SQL' WHEN trim(source_transaction_id, ' ') = '' THEN 'EMPTY'
            WHEN trim(source_transaction_id, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(source_transaction_id, ' ') END AS kind
FROM user_referral_logs
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'is_reward_granted' AS column_name,
       CASE WHEN is_reward_granted IS NULL THEN 'SQL' WHEN trim(is_reward_granted, ' ') = '' THEN 'EMPTY'
            WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(is_reward_granted, ' ') END AS kind
FROM user_referral_logs
UNION ALL
SELECT 'user_referral_statuses' AS table_name, 'description' AS column_name,
       CASE WHEN description IS NULL THEN 'SQL' WHEN trim(description, ' ') = '' THEN 'EMPTY'
            WHEN trim(description, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(description, ' ') END AS kind
FROM user_referral_statuses
UNION ALL
SELECT 'referral_rewards' AS table_name, 'reward_value' AS column_name,
       CASE WHEN reward_value IS NULL THEN 'SQL' WHEN trim(reward_value, ' ') = '' THEN 'EMPTY'
            WHEN trim(reward_value, ' ') IN ('null', 'NULL', 'Null', 'NaN', 'nan') THEN trim(reward_value, ' ') END AS kind
FROM referral_rewards
)
SELECT table_name, column_name, kind, CAST(count(*) AS BIGINT) AS rows FROM k WHERE kind IS NOT NULL GROUP BY ALL
