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
members AS (
  SELECT user_id, id, name, phone_number, homeclub, timezone_homeclub, membership_expired_date,
         CASE WHEN lower(trim(is_deleted, ' 	
')) IN ('true', 't', 'yes', 'y', '1') THEN true
              WHEN lower(trim(is_deleted, ' 	
')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_deleted
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id NULLS FIRST) AS rn FROM ul) WHERE rn = 1
),
rollup AS (
  SELECT user_referral_id,
         max(upper(is_reward_granted) = 'TRUE') AS is_reward_granted,
         max(CASE WHEN upper(is_reward_granted) = 'TRUE' THEN created_at END) AS reward_granted_at,
         max(CASE WHEN upper(is_reward_granted) = 'TRUE' THEN source_transaction_id END) AS source_transaction_id
  FROM rl GROUP BY user_referral_id
)
SELECT r.referral_id, r.updated_at, r.transaction_id,
       timezone(coalesce(m.timezone_homeclub, 'Asia/Jakarta'), r.referral_at) AS referral_at_local,
       timezone(coalesce(m.timezone_homeclub, 'Asia/Jakarta'), r.updated_at) AS updated_at_local,
       timezone(coalesce(m.timezone_homeclub, 'Asia/Jakarta'), g.reward_granted_at) AS reward_granted_at_local,
       CASE WHEN t.timezone_transaction IS NOT NULL THEN timezone(t.timezone_transaction, t.transaction_at) END AS transaction_at_local
FROM r
LEFT JOIN members m ON r.referrer_id = m.user_id
LEFT JOIN pt t ON r.transaction_id = t.transaction_id
LEFT JOIN rollup g ON r.referral_id = g.user_referral_id
