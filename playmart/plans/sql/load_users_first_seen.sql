-- The stored users, and the first delivered record of each unseen one.
WITH delivered AS (
    SELECT file_path, line_no, try_cast(user_id AS BIGINT) AS user_id,
           nullif(first_name, 'NaN') AS first_name, nullif(last_name, 'NaN') AS last_name,
           nullif(gender, 'NaN') AS gender, nullif(level, 'NaN') AS level
    FROM log_records
    WHERE regexp_full_match(user_id, '[0-9]{1,18}')
)
SELECT *, false AS added FROM dim_users
UNION ALL
SELECT user_id, first_name, last_name, gender, level, true
FROM delivered ANTI JOIN dim_users USING (user_id)
WHERE user_id <> 0
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path, line_no) = 1
