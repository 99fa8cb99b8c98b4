-- The users after a plays-only load, with their plays before December's files and in all.
WITH staged_events AS (
    SELECT file_path, line_no,
           epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS start_time,
           try_cast(user_id AS BIGINT) AS user_id, nullif(level, 'NaN') AS level, session_id,
           nullif(location, 'NaN') AS location, nullif(user_agent, 'NaN') AS user_agent,
           nullif(first_name, 'NaN') AS first_name, nullif(last_name, 'NaN') AS last_name,
           nullif(gender, 'NaN') AS gender, nullif(song, 'NaN') AS song,
           nullif(artist, 'NaN') AS artist, if(isnan(length), NULL, length) AS length
    FROM log_records
    WHERE page = 'NextSong'
      AND coalesce(user_id = 'NaN' OR regexp_full_match(user_id, '[0-9]{1,18}'), true)
      AND coalesce(length(rtrim(nullif(level, 'NaN'), ' ')), 0) <= 32
      AND coalesce(length(rtrim(nullif(first_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(last_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(gender, 'NaN'), ' ')), 0) <= 1
)
SELECT user_id,
       first(first_name ORDER BY file_path, line_no) AS first_name,
       first(last_name ORDER BY file_path, line_no) AS last_name,
       first(gender ORDER BY file_path, line_no) AS gender,
       last(level ORDER BY file_path, line_no) AS level,
       count(DISTINCT start_time) FILTER (file_path < 'log_data/2020/12') AS plays_at_stop,
       count(DISTINCT start_time) AS plays
FROM staged_events
WHERE start_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id
