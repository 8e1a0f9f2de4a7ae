WITH p AS (
SELECT 'user_referrals' AS table_name, 'referral_at' AS column_name, 'timestamp' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (referral_at) IS NULL) AS null_count,
       (SELECT count(DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END) FROM (SELECT referral_at AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT min(referral_at) AS x FROM user_referrals)) AS min_value,
       (SELECT coalesce(max(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT max(referral_at) AS x FROM user_referrals)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS s FROM (SELECT referral_at AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'referral_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (CASE WHEN trim(referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_id END AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_id END AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'referee_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (CASE WHEN trim(referee_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(referee_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_id END AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(referee_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_id END AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'referee_name' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (CASE WHEN trim(referee_name, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_name END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(referee_name, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_name END AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(referee_name, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_name END AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'referee_phone' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (CASE WHEN trim(referee_phone, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_phone END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(referee_phone, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_phone END AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(referee_phone, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referee_phone END AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'referral_reward_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (CASE WHEN trim(referral_reward_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_reward_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(referral_reward_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_reward_id END AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(referral_reward_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_reward_id END AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'referral_source' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (CASE WHEN trim(referral_source, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_source END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(referral_source, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_source END AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(referral_source, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referral_source END AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'referrer_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (CASE WHEN trim(referrer_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referrer_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(referrer_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referrer_id END AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(referrer_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE referrer_id END AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'transaction_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'updated_at' AS column_name, 'timestamp' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (updated_at) IS NULL) AS null_count,
       (SELECT count(DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END) FROM (SELECT updated_at AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT min(updated_at) AS x FROM user_referrals)) AS min_value,
       (SELECT coalesce(max(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT max(updated_at) AS x FROM user_referrals)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS s FROM (SELECT updated_at AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referrals' AS table_name, 'user_referral_status_id' AS column_name, 'int' AS data_type,
       (SELECT count(*) FROM user_referrals) AS row_count,
       (SELECT count(*) FROM user_referrals WHERE (user_referral_status_id) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT user_referral_status_id AS x FROM user_referrals) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(CAST(x AS VARCHAR)), '') FROM (SELECT min(user_referral_status_id) AS x FROM user_referrals)) AS min_value,
       (SELECT coalesce(max(CAST(x AS VARCHAR)), '') FROM (SELECT max(user_referral_status_id) AS x FROM user_referrals)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT user_referral_status_id AS x FROM user_referrals) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_logs' AS table_name, 'id' AS column_name, 'bigint' AS data_type,
       (SELECT count(*) FROM user_logs) AS row_count,
       (SELECT count(*) FROM user_logs WHERE (id) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT id AS x FROM user_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(CAST(x AS VARCHAR)), '') FROM (SELECT min(id) AS x FROM user_logs)) AS min_value,
       (SELECT coalesce(max(CAST(x AS VARCHAR)), '') FROM (SELECT max(id) AS x FROM user_logs)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT id AS x FROM user_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_logs' AS table_name, 'user_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_logs) AS row_count,
       (SELECT count(*) FROM user_logs WHERE (CASE WHEN trim(user_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(user_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_id END AS x FROM user_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(user_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_id END AS x FROM user_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_logs' AS table_name, 'name' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_logs) AS row_count,
       (SELECT count(*) FROM user_logs WHERE (CASE WHEN trim(name, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE name END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(name, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE name END AS x FROM user_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(name, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE name END AS x FROM user_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_logs' AS table_name, 'phone_number' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_logs) AS row_count,
       (SELECT count(*) FROM user_logs WHERE (CASE WHEN trim(phone_number, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE phone_number END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(phone_number, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE phone_number END AS x FROM user_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(phone_number, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE phone_number END AS x FROM user_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_logs' AS table_name, 'homeclub' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_logs) AS row_count,
       (SELECT count(*) FROM user_logs WHERE (CASE WHEN trim(homeclub, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE homeclub END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(homeclub, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE homeclub END AS x FROM user_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(homeclub, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE homeclub END AS x FROM user_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_logs' AS table_name, 'timezone_homeclub' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_logs) AS row_count,
       (SELECT count(*) FROM user_logs WHERE (CASE WHEN trim(timezone_homeclub, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_homeclub END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(timezone_homeclub, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_homeclub END AS x FROM user_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(timezone_homeclub, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_homeclub END AS x FROM user_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_logs' AS table_name, 'membership_expired_date' AS column_name, 'date' AS data_type,
       (SELECT count(*) FROM user_logs) AS row_count,
       (SELECT count(*) FROM user_logs WHERE (membership_expired_date) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT membership_expired_date AS x FROM user_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(CAST(x AS VARCHAR)), '') FROM (SELECT min(membership_expired_date) AS x FROM user_logs)) AS min_value,
       (SELECT coalesce(max(CAST(x AS VARCHAR)), '') FROM (SELECT max(membership_expired_date) AS x FROM user_logs)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT membership_expired_date AS x FROM user_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_logs' AS table_name, 'is_deleted' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_logs) AS row_count,
       (SELECT count(*) FROM user_logs WHERE (CASE WHEN trim(is_deleted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_deleted END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(is_deleted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_deleted END AS x FROM user_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(is_deleted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_deleted END AS x FROM user_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'lead_log' AS table_name, 'id' AS column_name, 'bigint' AS data_type,
       (SELECT count(*) FROM lead_log) AS row_count,
       (SELECT count(*) FROM lead_log WHERE (id) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT id AS x FROM lead_log) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(CAST(x AS VARCHAR)), '') FROM (SELECT min(id) AS x FROM lead_log)) AS min_value,
       (SELECT coalesce(max(CAST(x AS VARCHAR)), '') FROM (SELECT max(id) AS x FROM lead_log)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT id AS x FROM lead_log) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'lead_log' AS table_name, 'lead_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM lead_log) AS row_count,
       (SELECT count(*) FROM lead_log WHERE (CASE WHEN trim(lead_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE lead_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(lead_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE lead_id END AS x FROM lead_log) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(lead_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE lead_id END AS x FROM lead_log) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'lead_log' AS table_name, 'source_category' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM lead_log) AS row_count,
       (SELECT count(*) FROM lead_log WHERE (CASE WHEN trim(source_category, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_category END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(source_category, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_category END AS x FROM lead_log) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(source_category, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_category END AS x FROM lead_log) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'lead_log' AS table_name, 'created_at' AS column_name, 'timestamp' AS data_type,
       (SELECT count(*) FROM lead_log) AS row_count,
       (SELECT count(*) FROM lead_log WHERE (created_at) IS NULL) AS null_count,
       (SELECT count(DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END) FROM (SELECT created_at AS x FROM lead_log) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT min(created_at) AS x FROM lead_log)) AS min_value,
       (SELECT coalesce(max(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT max(created_at) AS x FROM lead_log)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS s FROM (SELECT created_at AS x FROM lead_log) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'lead_log' AS table_name, 'preferred_location' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM lead_log) AS row_count,
       (SELECT count(*) FROM lead_log WHERE (CASE WHEN trim(preferred_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE preferred_location END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(preferred_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE preferred_location END AS x FROM lead_log) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(preferred_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE preferred_location END AS x FROM lead_log) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'lead_log' AS table_name, 'timezone_location' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM lead_log) AS row_count,
       (SELECT count(*) FROM lead_log WHERE (CASE WHEN trim(timezone_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_location END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(timezone_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_location END AS x FROM lead_log) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(timezone_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_location END AS x FROM lead_log) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'lead_log' AS table_name, 'current_status' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM lead_log) AS row_count,
       (SELECT count(*) FROM lead_log WHERE (CASE WHEN trim(current_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE current_status END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(current_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE current_status END AS x FROM lead_log) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(current_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE current_status END AS x FROM lead_log) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM paid_transactions) AS row_count,
       (SELECT count(*) FROM paid_transactions WHERE (CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END AS x FROM paid_transactions) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_id END AS x FROM paid_transactions) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_status' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM paid_transactions) AS row_count,
       (SELECT count(*) FROM paid_transactions WHERE (CASE WHEN trim(transaction_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_status END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(transaction_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_status END AS x FROM paid_transactions) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(transaction_status, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_status END AS x FROM paid_transactions) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_at' AS column_name, 'timestamp' AS data_type,
       (SELECT count(*) FROM paid_transactions) AS row_count,
       (SELECT count(*) FROM paid_transactions WHERE (transaction_at) IS NULL) AS null_count,
       (SELECT count(DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END) FROM (SELECT transaction_at AS x FROM paid_transactions) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT min(transaction_at) AS x FROM paid_transactions)) AS min_value,
       (SELECT coalesce(max(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT max(transaction_at) AS x FROM paid_transactions)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS s FROM (SELECT transaction_at AS x FROM paid_transactions) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_location' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM paid_transactions) AS row_count,
       (SELECT count(*) FROM paid_transactions WHERE (CASE WHEN trim(transaction_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_location END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(transaction_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_location END AS x FROM paid_transactions) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(transaction_location, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_location END AS x FROM paid_transactions) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'paid_transactions' AS table_name, 'timezone_transaction' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM paid_transactions) AS row_count,
       (SELECT count(*) FROM paid_transactions WHERE (CASE WHEN trim(timezone_transaction, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_transaction END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(timezone_transaction, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_transaction END AS x FROM paid_transactions) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(timezone_transaction, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE timezone_transaction END AS x FROM paid_transactions) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'paid_transactions' AS table_name, 'transaction_type' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM paid_transactions) AS row_count,
       (SELECT count(*) FROM paid_transactions WHERE (CASE WHEN trim(transaction_type, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_type END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(transaction_type, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_type END AS x FROM paid_transactions) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(transaction_type, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE transaction_type END AS x FROM paid_transactions) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'id' AS column_name, 'bigint' AS data_type,
       (SELECT count(*) FROM user_referral_logs) AS row_count,
       (SELECT count(*) FROM user_referral_logs WHERE (id) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT id AS x FROM user_referral_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(CAST(x AS VARCHAR)), '') FROM (SELECT min(id) AS x FROM user_referral_logs)) AS min_value,
       (SELECT coalesce(max(CAST(x AS VARCHAR)), '') FROM (SELECT max(id) AS x FROM user_referral_logs)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT id AS x FROM user_referral_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'user_referral_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referral_logs) AS row_count,
       (SELECT count(*) FROM user_referral_logs WHERE (CASE WHEN trim(user_referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_referral_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(user_referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_referral_id END AS x FROM user_referral_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(user_referral_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE user_referral_id END AS x FROM user_referral_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'source_transaction_id' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referral_logs) AS row_count,
       (SELECT count(*) FROM user_referral_logs WHERE (CASE WHEN trim(source_transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_transaction_id END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(source_transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_transaction_id END AS x FROM user_referral_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(source_transaction_id, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE source_transaction_id END AS x FROM user_referral_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'created_at' AS column_name, 'timestamp' AS data_type,
       (SELECT count(*) FROM user_referral_logs) AS row_count,
       (SELECT count(*) FROM user_referral_logs WHERE (created_at) IS NULL) AS null_count,
       (SELECT count(DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END) FROM (SELECT created_at AS x FROM user_referral_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT min(created_at) AS x FROM user_referral_logs)) AS min_value,
       (SELECT coalesce(max(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT max(created_at) AS x FROM user_referral_logs)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS s FROM (SELECT created_at AS x FROM user_referral_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referral_logs' AS table_name, 'is_reward_granted' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referral_logs) AS row_count,
       (SELECT count(*) FROM user_referral_logs WHERE (CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END AS x FROM user_referral_logs) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(is_reward_granted, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE is_reward_granted END AS x FROM user_referral_logs) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referral_statuses' AS table_name, 'id' AS column_name, 'int' AS data_type,
       (SELECT count(*) FROM user_referral_statuses) AS row_count,
       (SELECT count(*) FROM user_referral_statuses WHERE (id) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT id AS x FROM user_referral_statuses) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(CAST(x AS VARCHAR)), '') FROM (SELECT min(id) AS x FROM user_referral_statuses)) AS min_value,
       (SELECT coalesce(max(CAST(x AS VARCHAR)), '') FROM (SELECT max(id) AS x FROM user_referral_statuses)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT id AS x FROM user_referral_statuses) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referral_statuses' AS table_name, 'description' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM user_referral_statuses) AS row_count,
       (SELECT count(*) FROM user_referral_statuses WHERE (CASE WHEN trim(description, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE description END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(description, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE description END AS x FROM user_referral_statuses) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(description, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE description END AS x FROM user_referral_statuses) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'user_referral_statuses' AS table_name, 'created_at' AS column_name, 'timestamp' AS data_type,
       (SELECT count(*) FROM user_referral_statuses) AS row_count,
       (SELECT count(*) FROM user_referral_statuses WHERE (created_at) IS NULL) AS null_count,
       (SELECT count(DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END) FROM (SELECT created_at AS x FROM user_referral_statuses) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT min(created_at) AS x FROM user_referral_statuses)) AS min_value,
       (SELECT coalesce(max(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT max(created_at) AS x FROM user_referral_statuses)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS s FROM (SELECT created_at AS x FROM user_referral_statuses) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'referral_rewards' AS table_name, 'id' AS column_name, 'int' AS data_type,
       (SELECT count(*) FROM referral_rewards) AS row_count,
       (SELECT count(*) FROM referral_rewards WHERE (id) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT id AS x FROM referral_rewards) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(CAST(x AS VARCHAR)), '') FROM (SELECT min(id) AS x FROM referral_rewards)) AS min_value,
       (SELECT coalesce(max(CAST(x AS VARCHAR)), '') FROM (SELECT max(id) AS x FROM referral_rewards)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT id AS x FROM referral_rewards) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'referral_rewards' AS table_name, 'reward_value' AS column_name, 'string' AS data_type,
       (SELECT count(*) FROM referral_rewards) AS row_count,
       (SELECT count(*) FROM referral_rewards WHERE (CASE WHEN trim(reward_value, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE reward_value END) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT CASE WHEN trim(reward_value, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE reward_value END AS x FROM referral_rewards) WHERE x IS NOT NULL) AS distinct_value_count,
       '' AS min_value,
       '' AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT CASE WHEN trim(reward_value, ' ') IN ('null', 'NULL', 'Null', '', 'NaN', 'nan') THEN NULL ELSE reward_value END AS x FROM referral_rewards) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'referral_rewards' AS table_name, 'created_at' AS column_name, 'timestamp' AS data_type,
       (SELECT count(*) FROM referral_rewards) AS row_count,
       (SELECT count(*) FROM referral_rewards WHERE (created_at) IS NULL) AS null_count,
       (SELECT count(DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END) FROM (SELECT created_at AS x FROM referral_rewards) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT min(created_at) AS x FROM referral_rewards)) AS min_value,
       (SELECT coalesce(max(strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END), '') FROM (SELECT max(created_at) AS x FROM referral_rewards)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT strftime(timezone('UTC', x), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', x)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', x)) % 1000000 AS VARCHAR), 6, '0'), '0') END AS s FROM (SELECT created_at AS x FROM referral_rewards) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
UNION ALL
SELECT 'referral_rewards' AS table_name, 'reward_type' AS column_name, 'int' AS data_type,
       (SELECT count(*) FROM referral_rewards) AS row_count,
       (SELECT count(*) FROM referral_rewards WHERE (reward_type) IS NULL) AS null_count,
       (SELECT count(DISTINCT CAST(x AS VARCHAR)) FROM (SELECT reward_type AS x FROM referral_rewards) WHERE x IS NOT NULL) AS distinct_value_count,
       (SELECT coalesce(min(CAST(x AS VARCHAR)), '') FROM (SELECT min(reward_type) AS x FROM referral_rewards)) AS min_value,
       (SELECT coalesce(max(CAST(x AS VARCHAR)), '') FROM (SELECT max(reward_type) AS x FROM referral_rewards)) AS max_value,
       (SELECT coalesce(string_agg(s, ' | ' ORDER BY s), '') FROM (SELECT DISTINCT CAST(x AS VARCHAR) AS s FROM (SELECT reward_type AS x FROM referral_rewards) WHERE x IS NOT NULL ORDER BY s LIMIT 3)) AS sample_values
)
SELECT table_name, column_name, data_type, CAST(row_count AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN row_count = 0 THEN 0.0 ELSE CAST((null_count * 20000 + row_count) // (2 * row_count) AS DOUBLE) / 100 END AS null_percentage,
       CAST(distinct_value_count AS BIGINT) AS distinct_value_count, min_value, max_value, sample_values
FROM p
