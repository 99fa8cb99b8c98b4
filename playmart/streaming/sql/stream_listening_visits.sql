-- Each user's events, cut into visits at pauses of more than 30 minutes.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), pauses AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS pause
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY start_time) AS visit_no
    FROM pauses
)
SELECT user_id, min(start_time) AS started, max(start_time) AS ended,
       count(DISTINCT ts) AS instants, count(DISTINCT ts) FILTER (page = 'NextSong') AS plays
FROM numbered
GROUP BY user_id, visit_no
