-- The facts that pipe-separated events add, with plays matched against the stored dimensions.
WITH split AS (
    SELECT file_path, line_no, [nullif(field, '\N') FOR field IN string_split(line, '|')] AS f
    FROM delimited_lines
), events AS (
    SELECT file_path, line_no, try_cast(f[1] AS TIMESTAMP) AS start_time,
           try_cast(f[2] AS BIGINT) AS user_id, nullif(f[3], 'NaN') AS level,
           try_cast(f[4] AS BIGINT) AS session_id, nullif(f[5], 'NaN') AS location,
           nullif(f[6], 'NaN') AS user_agent, nullif(f[10], 'NaN') AS song,
           nullif(f[11], 'NaN') AS artist, try_cast(f[12] AS DOUBLE) AS length
    FROM split
    WHERE len(f) = 12
      AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
      AND NOT starts_with(f[1], '0000')
      AND regexp_full_match(f[2], '\d{1,18}')
      AND coalesce(regexp_full_match(f[4], '\d{1,18}'), true)
      AND coalesce(regexp_full_match(f[12], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), true)
      AND coalesce(length(rtrim(f[3], ' ')), 0) <= 32
      AND coalesce(length(rtrim(f[7], ' ')), 0) <= 64
      AND coalesce(length(rtrim(f[8], ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(f[9], 'NaN'), ' ')), 0) <= 1
), lookup AS (
    SELECT song_id, artist_id, title, name, duration
    FROM dim_songs JOIN dim_artists USING (artist_id)
    QUALIFY row_number() OVER (PARTITION BY title, name, duration ORDER BY song_id) = 1
)
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       song, artist
FROM events
ANTI JOIN fact_songplays USING (start_time, user_id)
LEFT JOIN lookup ON title = song AND name = artist AND duration = length
WHERE start_time IS NOT NULL AND user_id <> 0
QUALIFY row_number() OVER (PARTITION BY start_time, user_id ORDER BY file_path, line_no) = 1
