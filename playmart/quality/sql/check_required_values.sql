-- The delivered records that lack a value for a key.
WITH required (source, file_path, line_no, column_name, value) AS (
    SELECT 'songs', file_path, line_no, unnest(['song_id', 'artist_id']),
           unnest([song_id, artist_id])
    FROM song_records WHERE song_id IS DISTINCT FROM ''
    UNION ALL
    SELECT 'logs', file_path, line_no, unnest(['user_id', 'ts']),
           unnest([user_id, if(ts BETWEEN -62135596800000 AND 253402300799999, 'set', NULL)])
    FROM log_records WHERE user_id IS DISTINCT FROM ''
)
SELECT source, file_path, line_no, column_name, if(value IS NULL, 'missing', 'nan_text') AS reason
FROM required
WHERE value IS NULL OR value = 'NaN'
