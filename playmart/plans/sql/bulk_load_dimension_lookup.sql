-- The facts that a bulk load adds when it matches plays against the updated dimensions.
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
), songs AS (
    SELECT song_id, title, artist_id, duration FROM dim_songs
    UNION ALL
    SELECT song_id, title, artist_id, duration FROM staged_songs
    ANTI JOIN dim_songs USING (song_id) WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1
), artists AS (
    SELECT artist_id, name FROM dim_artists
    UNION ALL
    SELECT artist_id, name FROM staged_songs
    ANTI JOIN dim_artists USING (artist_id) WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) = 1
), lookup AS (
    SELECT song_id, artist_id, title, name, duration FROM songs JOIN artists USING (artist_id)
    QUALIFY row_number() OVER (PARTITION BY title, name, duration ORDER BY song_id) = 1
)
SELECT start_time, user_id, level, song_id, artist_id, session_id, e.location, user_agent,
       song, artist
FROM staged_events e
ANTI JOIN fact_songplays USING (start_time, user_id)
LEFT JOIN lookup ON title = song AND name = artist AND duration = length
WHERE start_time IS NOT NULL AND user_id <> 0
QUALIFY row_number() OVER (PARTITION BY start_time, user_id ORDER BY e.file_path, e.line_no) = 1
