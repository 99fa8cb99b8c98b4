-- The first five plays in order of arrival.
SELECT file_path, line_no,
       epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS start_time,
       user_id, level, song, artist, length
FROM log_records
WHERE page = 'NextSong'
ORDER BY file_path, line_no
LIMIT 5
