-- The instants of a user whose first record is a page view and that also have a play.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
)
SELECT start_time, user_id, first(page ORDER BY file_path, line_no) AS kept_page,
       first(song ORDER BY file_path, line_no) FILTER (page = 'NextSong') AS song,
       first(artist ORDER BY file_path, line_no) FILTER (page = 'NextSong') AS artist,
       count(*) FILTER (page = 'NextSong') AS plays
FROM events
GROUP BY start_time, user_id
HAVING plays > 0 AND kept_page IS DISTINCT FROM 'NextSong'
