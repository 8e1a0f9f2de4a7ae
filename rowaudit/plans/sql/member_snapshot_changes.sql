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
p AS (SELECT user_id, id, lag(id) OVER w AS from_id, name, phone_number, homeclub, timezone_homeclub, membership_expired_date, is_deleted, lag(name) OVER w AS p_name, lag(phone_number) OVER w AS p_phone_number, lag(homeclub) OVER w AS p_homeclub, lag(timezone_homeclub) OVER w AS p_timezone_homeclub, lag(membership_expired_date) OVER w AS p_membership_expired_date, lag(is_deleted) OVER w AS p_is_deleted
      FROM ul WINDOW w AS (PARTITION BY user_id ORDER BY id))
SELECT user_id, from_id, id AS to_id, list_filter([CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END, CASE WHEN phone_number IS DISTINCT FROM p_phone_number THEN 'phone_number' END, CASE WHEN homeclub IS DISTINCT FROM p_homeclub THEN 'homeclub' END, CASE WHEN timezone_homeclub IS DISTINCT FROM p_timezone_homeclub THEN 'timezone_homeclub' END, CASE WHEN membership_expired_date IS DISTINCT FROM p_membership_expired_date THEN 'membership_expired_date' END, CASE WHEN is_deleted IS DISTINCT FROM p_is_deleted THEN 'is_deleted' END], lambda x: x IS NOT NULL) AS changed
FROM p WHERE from_id IS NOT NULL AND len(list_filter([CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END, CASE WHEN phone_number IS DISTINCT FROM p_phone_number THEN 'phone_number' END, CASE WHEN homeclub IS DISTINCT FROM p_homeclub THEN 'homeclub' END, CASE WHEN timezone_homeclub IS DISTINCT FROM p_timezone_homeclub THEN 'timezone_homeclub' END, CASE WHEN membership_expired_date IS DISTINCT FROM p_membership_expired_date THEN 'membership_expired_date' END, CASE WHEN is_deleted IS DISTINCT FROM p_is_deleted THEN 'is_deleted' END], lambda x: x IS NOT NULL)) > 0
