-- The records that a bulk load quarantines, and those that pass with their newest corrections.
-- The quarantine holds JSON, in which an infinite number is mistyped.
WITH fields AS (
    SELECT 'songs' AS source, file_path, line_no, column_name, old,
           coalesce(isinf(duration) OR isinf(artist_latitude) OR isinf(artist_longitude), false)
               AS infinite
    FROM (FROM song_records WHERE song_id IS DISTINCT FROM '')
    UNPIVOT INCLUDE NULLS (
        old FOR column_name IN (song_id, title, artist_id, artist_name, artist_location))
    UNION ALL
    SELECT 'logs', file_path, line_no, column_name, old, coalesce(isinf(length), false)
    FROM (SELECT * REPLACE (ts::VARCHAR AS ts) FROM log_records WHERE user_id IS DISTINCT FROM '')
    UNPIVOT INCLUDE NULLS (
        old FOR column_name IN (user_id, level, first_name, last_name, gender, ts))
), newest AS (
    SELECT *, if(column_name <> 'ts' OR regexp_full_match(new_value, '[0-9]{1,18}'), new_value, NULL)
               AS new
    FROM record_corrections
    QUALIFY row_number() OVER (
        PARTITION BY source, file_path, line_no, column_name ORDER BY correction_id DESC) = 1
), versions AS (
    SELECT source, file_path, line_no, column_name, infinite, corrected,
           if(corrected AND correction_id IS NOT NULL, new, old) AS value
    FROM fields LEFT JOIN newest USING (source, file_path, line_no, column_name),
         (VALUES (false), (true)) AS states(corrected)
), rules(place, fault, column_name, most) AS (
    VALUES (1, 'too_long', 'song_id', 64), (2, 'too_long', 'title', 256),
           (3, 'too_long', 'artist_id', 64), (4, 'too_long', 'artist_name', 256),
           (5, 'too_long', 'artist_location', 256), (6, 'missing', 'song_id', NULL),
           (7, 'missing', 'artist_id', NULL), (8, 'empty', 'song_id', NULL),
           (9, 'mistyped', 'user_id', NULL), (10, 'too_long', 'level', 32),
           (11, 'too_long', 'first_name', 64), (12, 'too_long', 'last_name', 64),
           (13, 'too_long', 'gender', 1), (14, 'missing', 'ts', NULL),
           (15, 'missing', 'user_id', NULL), (16, 'zero', 'user_id', NULL)
), checked AS (
    SELECT *, CASE fault
        WHEN 'too_long' THEN length(rtrim(nullif(value, 'NaN'), ' ')) > most
        WHEN 'missing' THEN nullif(value, 'NaN') IS NULL OR column_name = 'ts'
            AND try_cast(value AS BIGINT) NOT BETWEEN -62135596800000 AND 253402300799999
        WHEN 'empty' THEN value = ''
        WHEN 'mistyped' THEN NOT regexp_full_match(value, 'NaN|[0-9]{1,18}')
        WHEN 'zero' THEN try_cast(value AS BIGINT) = 0 END IS TRUE AS broken
    FROM versions JOIN rules USING (column_name)
), judged AS (
    SELECT source,
           arg_min(fault || '_' || column_name, place) FILTER (broken AND NOT corrected) AS reason,
           NOT bool_or(broken AND corrected OR infinite) AS passes
    FROM checked
    GROUP BY source, file_path, line_no
)
SELECT source, reason, count(*) AS records, count(*) FILTER (passes) AS released
FROM judged
WHERE reason IS NOT NULL
GROUP BY source, reason
