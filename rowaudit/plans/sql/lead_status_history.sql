WITH ll AS (
  SELECT id,
         CASE WHEN trim(lead_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE lead_id END AS lead_id,
         CASE WHEN trim(source_category, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_category END AS source_category,
         created_at,
         CASE WHEN trim(preferred_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE preferred_location END AS preferred_location,
         CASE WHEN trim(timezone_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_location END AS timezone_location,
         CASE WHEN trim(current_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE current_status END AS current_status
  FROM lead_log
)
SELECT lead_id, CAST(count(*) AS BIGINT) AS snapshots, arg_min_null(current_status, id) AS first_status, arg_max_null(current_status, id) AS last_status,
       CAST(count(DISTINCT current_status) AS BIGINT) AS distinct_statuses, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM ll GROUP BY lead_id
