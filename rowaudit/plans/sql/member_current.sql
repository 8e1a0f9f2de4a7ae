WITH ul AS (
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
)
SELECT * FROM members
