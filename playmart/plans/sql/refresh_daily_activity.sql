-- Distinct activities and users per date, before and after a delivery.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), activities AS (
    SELECT user_id, start_time, true AS stored FROM fact_songplays
    WHERE start_time IS NOT NULL AND user_id <> 0
    UNION ALL
    SELECT user_id, start_time, false FROM events
)
SELECT start_time::DATE AS event_date,
       count(DISTINCT (user_id, start_time)) FILTER (stored) AS activities_before,
       count(DISTINCT (user_id, start_time)) AS activities,
       count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, start_time)) <> activities_before AS changed
FROM activities
GROUP BY event_date
