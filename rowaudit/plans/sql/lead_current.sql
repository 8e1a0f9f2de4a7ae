WITH ll AS (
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
SELECT * FROM leads
