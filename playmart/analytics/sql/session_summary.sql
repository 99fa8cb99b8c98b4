-- Each session's span, events, plays, music time and last page.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), once AS (
    SELECT * FROM events WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, ts, item_in_session
                               ORDER BY file_path, line_no) = 1
)
SELECT user_id, session_id, min(start_time) AS started, max(start_time) AS ended,
       count(*) AS event_count, count(*) FILTER (page = 'NextSong') AS plays,
       sum(if(page = 'NextSong' AND isfinite(length) AND length > 0, length, 0)) AS music_seconds,
       last(page ORDER BY ts, item_in_session NULLS FIRST) AS last_page
FROM once
GROUP BY user_id, session_id
