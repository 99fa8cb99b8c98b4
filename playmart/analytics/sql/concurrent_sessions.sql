-- The users with overlapping sessions, by counting the open ones at each session's start.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), spans AS (
    SELECT user_id, session_id, min(start_time) AS started, max(start_time) AS ended
    FROM events WHERE session_id IS NOT NULL GROUP BY ALL
), at_start AS (
    SELECT a.user_id, a.session_id, a.started, count(*) AS open
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND a.started BETWEEN b.started AND b.ended
    GROUP BY ALL
)
SELECT user_id, count(*) AS sessions, max(open) AS peak_open,
       first(started ORDER BY open DESC, started) AS peak_time
FROM at_start
GROUP BY user_id
HAVING peak_open > 1
