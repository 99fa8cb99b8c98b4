-- Users by their level at the end of each date, and those who changed it since the day before.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), levels AS (
    SELECT * REPLACE (lower(level) AS level) FROM events WHERE lower(level) IN ('free', 'paid')
), day_ends AS (
    SELECT user_id, start_time::DATE AS day, last(level ORDER BY ts, file_path, line_no) AS level
    FROM levels GROUP BY ALL
), standing AS (
    SELECT activity_date, user_id, arg_max(level, day) AS today,
           arg_max(level, day) FILTER (day < activity_date) AS yesterday
    FROM (SELECT DISTINCT day AS activity_date FROM day_ends) JOIN day_ends ON day <= activity_date
    GROUP BY activity_date, user_id
)
SELECT activity_date,
       count(*) FILTER (today = 'paid') AS paid_users,
       count(*) FILTER (today = 'free') AS free_users,
       count(*) FILTER (yesterday = 'free' AND today = 'paid') AS upgrades,
       count(*) FILTER (yesterday = 'paid' AND today = 'free') AS downgrades
FROM standing
GROUP BY activity_date
