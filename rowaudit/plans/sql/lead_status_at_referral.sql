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
states AS (SELECT DISTINCT referral_id, updated_at, referee_id AS lead_id FROM r WHERE referral_source = 'Lead' AND referee_id IS NOT NULL)
SELECT referral_id, updated_at, s.lead_id, l.id AS snapshot_id, l.current_status AS lead_status
FROM states s
LEFT JOIN LATERAL (
  SELECT id, current_status FROM ll WHERE ll.lead_id = s.lead_id AND ll.created_at <= s.updated_at
  ORDER BY created_at DESC, id DESC LIMIT 1
) l ON true
