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
members AS (
  SELECT user_id, id, name, phone_number, homeclub, timezone_homeclub, membership_expired_date,
         CASE WHEN lower(trim(is_deleted, ' 	

')) IN ('true', 't', 'yes', 'y', '1') THEN true
              WHEN lower(trim(is_deleted, ' 	

')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_deleted
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id NULLS FIRST) AS rn FROM ul) WHERE rn = 1
),
leads AS (
  SELECT lead_id, id, source_category, created_at, preferred_location, timezone_location, current_status
  FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY id NULLS FIRST) AS rn FROM ll) WHERE rn = 1
),
rollup AS (
  SELECT user_referral_id,
         max(upper(is_reward_granted) = 'TRUE') AS is_reward_granted,
         max(CASE WHEN upper(is_reward_granted) = 'TRUE' THEN created_at END) AS reward_granted_at,
         max(CASE WHEN upper(is_reward_granted) = 'TRUE' THEN source_transaction_id END) AS source_transaction_id
  FROM rl GROUP BY user_referral_id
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
),
joined AS (
  SELECT r.*, m.name AS referrer_name0, m.phone_number AS referrer_phone_number0, m.homeclub AS referrer_homeclub0,
         m.timezone_homeclub AS referrer_timezone, m.membership_expired_date AS referrer_membership_expired_date,
         m.is_deleted AS referrer_is_deleted, l.source_category AS lead_source_category,
         s.description AS status0, d.num_reward_days AS days0,
         t.transaction_status AS tstatus0, t.transaction_at, t.transaction_location AS tloc0,
         t.timezone_transaction, t.transaction_type AS ttype0,
         g.is_reward_granted AS granted0, g.reward_granted_at
  FROM r
  LEFT JOIN members m ON r.referrer_id = m.user_id
  LEFT JOIN leads l ON r.referee_id = l.lead_id
  LEFT JOIN st s ON r.user_referral_status_id = s.id
  LEFT JOIN reward_days d ON (CASE WHEN regexp_full_match(trim(r.referral_reward_id), '[+-]?[0-9]+([.][0-9]*)?') THEN TRY_CAST(regexp_extract(trim(r.referral_reward_id), '^[+-]?[0-9]+') AS INTEGER) END) = d.id
  LEFT JOIN pt t ON r.transaction_id = t.transaction_id
  LEFT JOIN rollup g ON r.referral_id = g.user_referral_id
),
details AS (
  SELECT *,
         CASE WHEN referral_source IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(referral_source), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS source_tc,
         coalesce(CASE WHEN CASE WHEN referral_source = 'User Sign Up' THEN 'Online' WHEN referral_source = 'Draft Transaction' THEN 'Offline' WHEN referral_source = 'Lead' THEN lead_source_category END IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(CASE WHEN referral_source = 'User Sign Up' THEN 'Online' WHEN referral_source = 'Draft Transaction' THEN 'Offline' WHEN referral_source = 'Lead' THEN lead_source_category END), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END, 'Unknown') AS referral_source_category,
         coalesce(CASE WHEN referrer_name0 IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(referrer_name0), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END, 'Unknown') AS referrer_name,
         coalesce(CASE WHEN referee_name IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(referee_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END, 'Unknown') AS referee_name_tc,
         coalesce(referrer_phone_number0, 'Unknown') AS referrer_phone_number,
         coalesce(referrer_homeclub0, 'Unknown') AS referrer_homeclub,
         coalesce(CASE WHEN status0 IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(status0), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END, 'Unknown') AS referral_status,
         coalesce(days0, 0) AS num_reward_days,
         coalesce(CASE WHEN tstatus0 IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(tstatus0), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END, 'No Transaction') AS transaction_status,
         coalesce(CASE WHEN ttype0 IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(ttype0), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END, 'No Transaction') AS transaction_type,
         coalesce(tloc0, 'Unknown') AS transaction_location,
         coalesce(granted0, false) AS is_reward_granted,
         timezone(coalesce(referrer_timezone, 'Asia/Jakarta'), referral_at) AS referral_at_local,
         timezone(coalesce(referrer_timezone, 'Asia/Jakarta'), updated_at) AS updated_at_local,
         timezone(coalesce(referrer_timezone, 'Asia/Jakarta'), reward_granted_at) AS reward_granted_at_local,
         CASE WHEN timezone_transaction IS NOT NULL THEN timezone(timezone_transaction, transaction_at) END AS transaction_at_local
  FROM joined
),
flags AS (
  SELECT *,
         coalesce(num_reward_days > 0 AND referral_status = 'Berhasil' AND transaction_id IS NOT NULL
                  AND transaction_status = 'Paid' AND transaction_type = 'New' AND transaction_at > referral_at
                  AND date_trunc('month', timezone('UTC', transaction_at)) = date_trunc('month', timezone('UTC', referral_at))
                  AND referrer_membership_expired_date >= CAST(timezone('UTC', transaction_at) AS DATE)
                  AND referrer_is_deleted = false AND is_reward_granted = true, false) AS v1,
         coalesce(referral_status IN ('Menunggu', 'Tidak Berhasil') AND num_reward_days = 0, false) AS v2,
         coalesce(transaction_at < referral_at, false) AS i5,
         coalesce(num_reward_days > 0 AND transaction_id IS NULL, false) AS i2,
         coalesce(num_reward_days > 0 AND referral_status <> 'Berhasil', false) AS i1,
         coalesce(referral_status = 'Berhasil' AND num_reward_days = 0, false) AS i4,
         coalesce(num_reward_days = 0 AND transaction_status = 'Paid' AND transaction_at > referral_at, false) AS i3
  FROM details
),
judged AS (
  SELECT *,
         v1 OR v2 AS is_business_logic_valid,
         CASE WHEN v1 OR v2 THEN NULL
              WHEN i5 THEN 'Transaction occurred before the referral was created'
              WHEN i2 THEN 'Reward value assigned but referral has no transaction ID'
              WHEN i1 THEN 'Reward value assigned but referral status is not Berhasil'
              WHEN i4 THEN 'Referral status is Berhasil but reward value is null/zero'
              WHEN i3 THEN 'No reward assigned but a paid transaction exists after referral'
              ELSE 'Does not satisfy any known valid pattern' END AS fraud_reason,
         CASE WHEN v1 THEN 'V1' WHEN v2 THEN 'V2' WHEN i5 THEN 'I5' WHEN i2 THEN 'I2' WHEN i1 THEN 'I1'
              WHEN i4 THEN 'I4' WHEN i3 THEN 'I3' ELSE 'FALLBACK' END AS outcome
  FROM flags
),
jm AS (SELECT *, CAST(date_trunc('month', timezone('UTC', referral_at)) AS DATE) AS month, referrer_homeclub AS club FROM judged),
cms AS (SELECT club, month, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_business_logic_valid) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE NOT is_business_logic_valid) AS BIGINT) AS invalid_rows,
       CAST(coalesce(sum(num_reward_days) FILTER (WHERE v1), 0) AS BIGINT) AS reward_days_valid,
       CAST(coalesce(sum(num_reward_days) FILTER (WHERE NOT is_business_logic_valid), 0) AS BIGINT) AS reward_days_invalid
FROM jm GROUP BY club, month)
SELECT c.club, c.month, c.rows, p.rows AS prev_rows, c.rows - p.rows AS change
FROM cms c LEFT JOIN cms p ON c.club = p.club AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
