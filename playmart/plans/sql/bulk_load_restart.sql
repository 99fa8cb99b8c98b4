-- Each star table's rows before a bulk load, once time is written, and at its end.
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
), staged_songs AS (
    SELECT file_path, line_no, nullif(song_id, 'NaN') AS song_id, nullif(title, 'NaN') AS title,
           nullif(artist_id, 'NaN') AS artist_id, year,
           if(isnan(duration), NULL, duration) AS duration, nullif(artist_name, 'NaN') AS name,
           nullif(artist_location, 'NaN') AS location,
           if(isnan(artist_latitude), NULL, artist_latitude) AS latitude,
           if(isnan(artist_longitude), NULL, artist_longitude) AS longitude
    FROM song_records
    WHERE song_id IS DISTINCT FROM ''
      AND coalesce(length(rtrim(nullif(song_id, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(artist_id, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(title, 'NaN'), ' ')), 0) <= 256
      AND coalesce(length(rtrim(nullif(artist_name, 'NaN'), ' ')), 0) <= 256
      AND coalesce(length(rtrim(nullif(artist_location, 'NaN'), ' ')), 0) <= 256
), growth (table_name, before_stop, stored, added) AS (
    SELECT 'artists', true, (SELECT count(*) FROM dim_artists), count(DISTINCT artist_id)
    FROM staged_songs ANTI JOIN dim_artists USING (artist_id)
    UNION ALL
    SELECT 'songs', true, (SELECT count(*) FROM dim_songs), count(DISTINCT song_id)
    FROM staged_songs ANTI JOIN dim_songs USING (song_id)
    UNION ALL
    SELECT 'time', true, (SELECT count(*) FROM dim_time), count(DISTINCT start_time)
    FROM staged_events ANTI JOIN dim_time USING (start_time)
    UNION ALL
    SELECT 'users', false, (SELECT count(*) FROM dim_users), count(DISTINCT user_id)
    FROM staged_events ANTI JOIN dim_users USING (user_id) WHERE user_id <> 0
    UNION ALL
    SELECT 'songplays', false, (SELECT count(*) FROM fact_songplays),
           count(DISTINCT (start_time, user_id))
    FROM staged_events ANTI JOIN fact_songplays USING (start_time, user_id)
    WHERE user_id <> 0 AND start_time IS NOT NULL
)
SELECT table_name, stored AS rows_before, stored + if(before_stop, added, 0) AS rows_at_stop,
       stored + added AS rows_after
FROM growth
