-- The records of a parsed delivery that a bulk load quarantines, by the first reason that fits.
WITH judged AS (
    SELECT 'songs' AS source, file_path, line_no, CASE
        WHEN length(rtrim(song_id, ' ')) > 64 THEN 'too_long_song_id'
        WHEN length(rtrim(title, ' ')) > 256 THEN 'too_long_title'
        WHEN length(rtrim(artist_id, ' ')) > 64 THEN 'too_long_artist_id'
        WHEN length(rtrim(artist_name, ' ')) > 256 THEN 'too_long_artist_name'
        WHEN length(rtrim(artist_location, ' ')) > 256 THEN 'too_long_artist_location'
        WHEN nullif(song_id, 'NaN') IS NULL THEN 'missing_song_id'
        WHEN nullif(artist_id, 'NaN') IS NULL THEN 'missing_artist_id' END AS reason
    FROM song_records
    WHERE song_id IS DISTINCT FROM ''
    UNION ALL
    SELECT 'logs', file_path, line_no, CASE
        WHEN NOT regexp_full_match(user_id, 'NaN|[0-9]{1,18}') THEN 'mistyped_user_id'
        WHEN length(rtrim(level, ' ')) > 32 THEN 'too_long_level'
        WHEN length(rtrim(first_name, ' ')) > 64 THEN 'too_long_first_name'
        WHEN length(rtrim(last_name, ' ')) > 64 THEN 'too_long_last_name'
        WHEN length(rtrim(nullif(gender, 'NaN'), ' ')) > 1 THEN 'too_long_gender'
        WHEN ts IS NULL OR ts NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'missing_ts'
        WHEN nullif(user_id, 'NaN') IS NULL THEN 'missing_user_id'
        WHEN try_cast(user_id AS BIGINT) = 0 THEN 'zero_user_id' END
    FROM log_records
    WHERE user_id IS DISTINCT FROM ''
)
SELECT source, reason, count(*) AS records, count(DISTINCT file_path) AS files,
       min(file_path) AS file_path, first(line_no ORDER BY file_path, line_no) AS line_no
FROM judged
WHERE reason IS NOT NULL
GROUP BY source, reason
