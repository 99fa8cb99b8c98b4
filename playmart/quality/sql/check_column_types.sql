-- The delivered values that are too long for their column or not of its type.
WITH texts (source, file_path, line_no, column_name, value, most) AS (
    SELECT 'songs', file_path, line_no,
           unnest(['song_id', 'artist_id', 'title', 'artist_name', 'artist_location']),
           unnest([song_id, artist_id, title, artist_name, artist_location]),
           unnest([64, 64, 256, 256, 256])
    FROM song_records
    UNION ALL
    SELECT 'logs', file_path, line_no, unnest(['level', 'first_name', 'last_name', 'gender']),
           unnest([level, first_name, last_name, gender]), unnest([32, 64, 64, 1])
    FROM log_records
)
SELECT source, file_path, line_no, column_name, 'too_long' AS reason, value
FROM texts WHERE value <> 'NaN' AND length(rtrim(value, ' ')) > most
UNION ALL
SELECT 'logs', file_path, line_no, 'user_id', 'not_integer', user_id
FROM log_records WHERE NOT regexp_full_match(user_id, '[0-9]{0,18}|NaN')
