-- The five standard reports on the stored warehouse plus this delivery, counted afresh.
WITH staged_events AS (
    SELECT file_path, line_no,
           epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS start_time,
           try_cast(user_id AS BIGINT) AS user_id, nullif(level, 'NaN') AS level,
           nullif(location, 'NaN') AS location, nullif(song, 'NaN') AS song,
           nullif(artist, 'NaN') AS artist
    FROM log_records
    WHERE coalesce(user_id = 'NaN' OR regexp_full_match(user_id, '[0-9]{1,18}'), true)
      AND coalesce(length(rtrim(nullif(level, 'NaN'), ' ')), 0) <= 32
      AND coalesce(length(rtrim(nullif(first_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(last_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(gender, 'NaN'), ' ')), 0) <= 1
), facts AS (
    SELECT start_time, user_id, level, location, song, artist FROM fact_songplays
    UNION ALL
    SELECT start_time, user_id, level, location, song, artist FROM staged_events
    ANTI JOIN fact_songplays USING (start_time, user_id)
    WHERE start_time IS NOT NULL AND user_id <> 0
    QUALIFY row_number() OVER (PARTITION BY start_time, user_id ORDER BY file_path, line_no) = 1
), instants AS (
    SELECT start_time, hour, day FROM dim_time
    UNION ALL
    SELECT DISTINCT start_time, hour(start_time), day(start_time) FROM staged_events
    ANTI JOIN dim_time USING (start_time)
), reports (report, position, label, detail, users) AS (
    SELECT 'top_songs', row_number() OVER (ORDER BY count(song) DESC, song, artist) AS n,
           song, artist, count(song)
    FROM facts GROUP BY song, artist QUALIFY n <= 15
    UNION ALL
    SELECT 'top_locations', row_number() OVER (ORDER BY count(location) DESC, location) AS n,
           location, NULL, count(location)
    FROM facts GROUP BY location QUALIFY n <= 20
    UNION ALL
    SELECT 'activity_by_hour', row_number() OVER (ORDER BY hour), hour::VARCHAR, NULL, count(hour)
    FROM facts JOIN instants USING (start_time) GROUP BY hour
    UNION ALL
    SELECT 'activity_by_day', row_number() OVER (ORDER BY day), day::VARCHAR, NULL, count(day)
    FROM facts JOIN instants USING (start_time) GROUP BY day
    UNION ALL
    SELECT 'users_by_level', row_number() OVER (ORDER BY level), level, NULL, count(level)
    FROM (SELECT DISTINCT user_id, level FROM facts) GROUP BY level
)
SELECT * REPLACE (position::INTEGER AS position) FROM reports
