-- The facts that a bulk load makes of raw song and log lines.
WITH event_objects AS (
    SELECT file_path, line_no, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM log_lines
    WHERE ends_with(file_path, '.json') AND trim(line, ' ' || chr(9)) <> ''
    QUALIFY NOT bool_or(regexp_full_match(line, '\s*\{\s*\}\s*'))
        OVER (PARTITION BY file_path ORDER BY line_no)
), parsed_events AS (
    SELECT file_path, line_no, j ->> 'userId' AS user_id, j ->> 'page' AS page,
           j ->> 'level' AS level, j ->> 'location' AS location, j ->> 'userAgent' AS user_agent,
           j ->> 'firstName' AS first_name, j ->> 'lastName' AS last_name, j ->> 'gender' AS gender,
           j ->> 'song' AS song, j ->> 'artist' AS artist, try_cast(j ->> 'ts' AS BIGINT) AS ts,
           try_cast(j ->> 'sessionId' AS BIGINT) AS session_id,
           try_cast(j ->> 'length' AS DOUBLE) AS length
    FROM event_objects
    WHERE json_type(j) = 'OBJECT'
      AND (nullif(j ->> 'ts', 'NaN') IS NULL
           OR json_type(j -> 'ts') IN ('BIGINT', 'UBIGINT') AND ts IS NOT NULL)
      AND (nullif(j ->> 'sessionId', 'NaN') IS NULL
           OR json_type(j -> 'sessionId') IN ('BIGINT', 'UBIGINT') AND session_id IS NOT NULL)
      AND (nullif(j ->> 'length', 'NaN') IS NULL
           OR json_type(j -> 'length') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
), staged_events AS (
    SELECT file_path, line_no,
           epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS start_time,
           try_cast(user_id AS BIGINT) AS user_id, nullif(level, 'NaN') AS level, session_id,
           nullif(location, 'NaN') AS location, nullif(user_agent, 'NaN') AS user_agent,
           nullif(first_name, 'NaN') AS first_name, nullif(last_name, 'NaN') AS last_name,
           nullif(gender, 'NaN') AS gender, nullif(song, 'NaN') AS song,
           nullif(artist, 'NaN') AS artist, if(isnan(length), NULL, length) AS length
    FROM parsed_events
    WHERE coalesce(user_id = 'NaN' OR regexp_full_match(user_id, '[0-9]{1,18}'), true)
      AND coalesce(length(rtrim(nullif(level, 'NaN'), ' ')), 0) <= 32
      AND coalesce(length(rtrim(nullif(first_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(last_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(gender, 'NaN'), ' ')), 0) <= 1
), song_objects AS (
    SELECT file_path, line_no, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM song_lines
    WHERE ends_with(file_path, '.json') AND trim(line, ' ' || chr(9)) <> ''
    QUALIFY NOT bool_or(regexp_full_match(line, '\s*\{\s*\}\s*'))
        OVER (PARTITION BY file_path ORDER BY line_no)
), parsed_songs AS (
    SELECT file_path, line_no, j ->> 'song_id' AS song_id, j ->> 'title' AS title,
           j ->> 'artist_id' AS artist_id, j ->> 'artist_name' AS artist_name,
           j ->> 'artist_location' AS artist_location, try_cast(j ->> 'year' AS INTEGER) AS year,
           try_cast(j ->> 'duration' AS DOUBLE) AS duration,
           try_cast(j ->> 'artist_latitude' AS DOUBLE) AS artist_latitude,
           try_cast(j ->> 'artist_longitude' AS DOUBLE) AS artist_longitude
    FROM song_objects
    WHERE json_type(j) = 'OBJECT'
      AND (nullif(j ->> 'year', 'NaN') IS NULL
           OR json_type(j -> 'year') IN ('BIGINT', 'UBIGINT') AND year IS NOT NULL)
      AND (nullif(j ->> 'duration', 'NaN') IS NULL
           OR json_type(j -> 'duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (nullif(j ->> 'artist_latitude', 'NaN') IS NULL
           OR json_type(j -> 'artist_latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (nullif(j ->> 'artist_longitude', 'NaN') IS NULL
           OR json_type(j -> 'artist_longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
), staged_songs AS (
    SELECT file_path, line_no, nullif(song_id, 'NaN') AS song_id, nullif(title, 'NaN') AS title,
           nullif(artist_id, 'NaN') AS artist_id, year,
           if(isnan(duration), NULL, duration) AS duration, nullif(artist_name, 'NaN') AS name,
           nullif(artist_location, 'NaN') AS location,
           if(isnan(artist_latitude), NULL, artist_latitude) AS latitude,
           if(isnan(artist_longitude), NULL, artist_longitude) AS longitude
    FROM parsed_songs
    WHERE song_id IS DISTINCT FROM ''
      AND coalesce(length(rtrim(nullif(song_id, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(artist_id, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(title, 'NaN'), ' ')), 0) <= 256
      AND coalesce(length(rtrim(nullif(artist_name, 'NaN'), ' ')), 0) <= 256
      AND coalesce(length(rtrim(nullif(artist_location, 'NaN'), ' ')), 0) <= 256
), lookup AS (
    SELECT * FROM staged_songs WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, name, duration ORDER BY file_path, line_no) = 1
)
SELECT start_time, user_id, level, song_id, artist_id, session_id, e.location, user_agent,
       song, artist
FROM staged_events e
LEFT JOIN lookup ON title = song AND name = artist AND duration = length
WHERE start_time IS NOT NULL AND user_id <> 0
QUALIFY row_number() OVER (PARTITION BY start_time, user_id ORDER BY e.file_path, e.line_no) = 1
