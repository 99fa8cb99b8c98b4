-- Distinct activities, plays and users per clock hour.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
)
SELECT date_trunc('hour', start_time) AS hour_start, count(DISTINCT (user_id, ts)) AS activities,
       count(DISTINCT (user_id, ts)) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT user_id) AS users
FROM events
GROUP BY hour_start
