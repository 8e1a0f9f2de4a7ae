SELECT 'user_logs' AS table_name, 'is_deleted' AS column_name, is_deleted AS raw_value,
       CASE WHEN lower(trim((CASE WHEN trim(is_deleted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_deleted END), ' 	
')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim((CASE WHEN trim(is_deleted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_deleted END), ' 	
')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS lenient,
       upper(CASE WHEN trim(is_deleted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_deleted END) = 'TRUE' AS strict,
       CAST(count(*) AS BIGINT) AS rows
FROM user_logs GROUP BY is_deleted
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'is_reward_granted' AS column_name, is_reward_granted AS raw_value,
       CASE WHEN lower(trim((CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END), ' 	
')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim((CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END), ' 	
')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS lenient,
       upper(CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END) = 'TRUE' AS strict,
       CAST(count(*) AS BIGINT) AS rows
FROM user_referral_logs GROUP BY is_reward_granted
