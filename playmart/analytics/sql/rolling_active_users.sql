-- Distinct users per active date and over the trailing 7 and 28 days.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), active AS (
    SELECT DISTINCT user_id, start_time::DATE AS day FROM events
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       daily_users / users_28d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
