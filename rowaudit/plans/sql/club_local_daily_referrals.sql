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
members AS (
  SELECT user_id, id, name, phone_number, homeclub, timezone_homeclub, membership_expired_date,
         CASE WHEN lower(trim(is_deleted, ' 	
')) IN ('true', 't', 'yes', 'y', '1') THEN true
              WHEN lower(trim(is_deleted, ' 	
')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_deleted
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id NULLS FIRST) AS rn FROM ul) WHERE rn = 1
),
e AS (SELECT DISTINCT referrer_id, referral_id, referral_at FROM r)
SELECT coalesce(m.homeclub, 'Unknown') AS club, CAST(timezone(coalesce(m.timezone_homeclub, 'Asia/Jakarta'), e.referral_at) AS DATE) AS local_day,
       CAST(count(DISTINCT e.referral_id) AS BIGINT) AS referrals
FROM e LEFT JOIN members m ON e.referrer_id = m.user_id GROUP BY ALL
