WITH pt AS (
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
seen AS (
  SELECT *, max(created_at) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM rl
)
SELECT DISTINCT transaction_id, transaction_at, id AS log_id, user_referral_id, created_at AS granted_at
FROM pt JOIN seen ON transaction_id = source_transaction_id
WHERE lower(transaction_status) = 'paid'
  AND upper(is_reward_granted) = 'TRUE'
  AND (prior IS NULL OR epoch_us(created_at) >= epoch_us(prior) - CAST(1209600000000 AS BIGINT))
  AND abs(epoch_us(created_at) - epoch_us(transaction_at)) <= CAST(2592000000000 AS BIGINT)
