-- The plays that the stored fact lacks, with their ids in the stored catalogue.
WITH staged_events AS (
    SELECT file_path, line_no,
           epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS start_time,
           try_cast(user_id AS BIGINT) AS user_id, nullif(level, 'NaN') AS level, session_id,
           nullif(location, 'NaN') AS location, nullif(user_agent, 'NaN') AS user_agent,
           nullif(first_name, 'NaN') AS first_name, nullif(last_name, 'NaN') AS last_name,
           nullif(gender, 'NaN') AS gender, nullif(song, 'NaN') AS song,
           nullif(artist, 'NaN') AS artist, if(isnan(length), NULL, length) AS length
    FROM log_records
    WHERE page = 'NextSong' AND regexp_full_match(user_id, '[0-9]{1,18}')
), lookup AS (
    SELECT song_id, artist_id, title, name, duration
    FROM dim_songs JOIN dim_artists USING (artist_id)
    QUALIFY row_number() OVER (PARTITION BY title, name, duration ORDER BY song_id) = 1
)
SELECT start_time, user_id, level, song_id, artist_id, session_id, e.location, user_agent,
       song, artist
FROM staged_events e
ANTI JOIN fact_songplays USING (start_time, user_id)
LEFT JOIN lookup ON title = song AND name = artist AND duration = length
WHERE start_time IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY start_time, user_id ORDER BY e.file_path, e.line_no) = 1
