-- The users once unseen ones are inserted and each level follows the last play.
WITH delivered AS (
    SELECT file_path, line_no, try_cast(user_id AS BIGINT) AS user_id,
           nullif(first_name, 'NaN') AS first_name, nullif(last_name, 'NaN') AS last_name,
           nullif(gender, 'NaN') AS gender, nullif(level, 'NaN') AS level
    FROM log_records
    WHERE page = 'NextSong' AND regexp_full_match(user_id, '[0-9]{1,18}')
), history AS (
    SELECT *, 0 AS age FROM dim_users UNION ALL BY NAME SELECT *, 1 AS age FROM delivered
)
SELECT user_id,
       first(first_name ORDER BY age, file_path, line_no) AS first_name,
       first(last_name ORDER BY age, file_path, line_no) AS last_name,
       first(gender ORDER BY age, file_path, line_no) AS gender,
       last(level ORDER BY age, file_path, line_no) AS level,
       CASE WHEN min(age) = 1 THEN 'inserted'
            WHEN first(level ORDER BY age)
                 IS DISTINCT FROM last(level ORDER BY age, file_path, line_no) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM history
GROUP BY user_id
