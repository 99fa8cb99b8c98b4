-- Each user's newest level by event time, or else the stored one.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), levels AS (
    SELECT * REPLACE (lower(level) AS level) FROM events WHERE lower(level) IN ('free', 'paid')
), newest AS (
    SELECT user_id, last(level ORDER BY ts, file_path, line_no) AS level,
           max(start_time) AS level_time
    FROM levels GROUP BY user_id
)
SELECT user_id, coalesce(n.level, d.level) AS level, level_time, d.user_id IS NULL AS added
FROM dim_users d FULL JOIN newest n USING (user_id)
