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
leads AS (
  SELECT lead_id, id, source_category, created_at, preferred_location, timezone_location, current_status
  FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY id NULLS FIRST) AS rn FROM ll) WHERE rn = 1
)
SELECT r.referral_id, r.updated_at, CASE WHEN r.referral_source IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(r.referral_source), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS referral_source,
       coalesce(CASE WHEN CASE WHEN r.referral_source = 'User Sign Up' THEN 'Online' WHEN r.referral_source = 'Draft Transaction' THEN 'Offline' WHEN r.referral_source = 'Lead' THEN l.source_category END IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(CASE WHEN r.referral_source = 'User Sign Up' THEN 'Online' WHEN r.referral_source = 'Draft Transaction' THEN 'Offline' WHEN r.referral_source = 'Lead' THEN l.source_category END), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END, 'Unknown') AS referral_source_category
FROM r LEFT JOIN leads l ON r.referee_id = l.lead_id
