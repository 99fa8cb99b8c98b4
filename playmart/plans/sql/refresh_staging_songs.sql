-- The raw song lines that a bulk load stages, as typed rows.
WITH song_objects AS (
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
)
SELECT * FROM staged_songs
