WITH pt AS (
  SELECT CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END AS transaction_id,
         CASE WHEN trim(transaction_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_status END AS transaction_status,
         transaction_at,
         CASE WHEN trim(transaction_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_location END AS transaction_location,
         CASE WHEN trim(timezone_transaction, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_transaction END AS timezone_transaction,
         CASE WHEN trim(transaction_type, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_type END AS transaction_type
  FROM paid_transactions
)
SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM pt p2 WHERE p2.transaction_id = p.transaction_id)) AS BIGINT) AS variants,
       list_sort(list_distinct(list(transaction_status))) AS statuses
FROM pt p GROUP BY transaction_id HAVING count(*) >= 2
