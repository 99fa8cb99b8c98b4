-- The five standard reports on a warehouse that holds just this delivery.
WITH staged_events AS (
    SELECT file_path, line_no,
           epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS start_time,
           try_cast(user_id AS BIGINT) AS user_id, nullif(level, 'NaN') AS level, session_id,
           nullif(location, 'NaN') AS location, nullif(user_agent, 'NaN') AS user_agent,
           nullif(first_name, 'NaN') AS first_name, nullif(last_name, 'NaN') AS last_name,
           nullif(gender, 'NaN') AS gender, nullif(song, 'NaN') AS song,
           nullif(artist, 'NaN') AS artist, if(isnan(length), NULL, length) AS length
    FROM log_records
    WHERE coalesce(user_id = 'NaN' OR regexp_full_match(user_id, '[0-9]{1,18}'), true)
      AND coalesce(length(rtrim(nullif(level, 'NaN'), ' ')), 0) <= 32
      AND coalesce(length(rtrim(nullif(first_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(last_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(gender, 'NaN'), ' ')), 0) <= 1
), facts AS (
    SELECT * FROM staged_events WHERE start_time IS NOT NULL AND user_id <> 0
    QUALIFY row_number() OVER (PARTITION BY start_time, user_id ORDER BY file_path, line_no) = 1
), reports (report, position, label, detail, users) AS (
    SELECT 'top_songs', row_number() OVER (ORDER BY count(song) DESC, song, artist) AS n,
           song, artist, count(song)
    FROM facts GROUP BY song, artist QUALIFY n <= 15
    UNION ALL
    SELECT 'top_locations', row_number() OVER (ORDER BY count(location) DESC, location) AS n,
           location, NULL, count(location)
    FROM facts GROUP BY location QUALIFY n <= 20
    UNION ALL
    SELECT 'activity_by_hour', row_number() OVER (ORDER BY hour(start_time)),
           hour(start_time)::VARCHAR, NULL, count(*)
    FROM facts GROUP BY hour(start_time)
    UNION ALL
    SELECT 'activity_by_day', row_number() OVER (ORDER BY day(start_time)),
           day(start_time)::VARCHAR, NULL, count(*)
    FROM facts GROUP BY day(start_time)
    UNION ALL
    SELECT 'users_by_level', row_number() OVER (ORDER BY level), level, NULL, count(level)
    FROM (SELECT DISTINCT user_id, level FROM facts) GROUP BY level
)
SELECT * REPLACE (position::INTEGER AS position) FROM reports
