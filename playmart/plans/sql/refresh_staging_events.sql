-- The raw log lines that a bulk load stages, as typed rows.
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
)
SELECT * FROM staged_events
