-- How much of each song is heard before the next play of the session.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), plays AS (
    SELECT * FROM events WHERE page = 'NextSong' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, ts ORDER BY file_path, line_no) = 1
), timed AS (
    SELECT *, (lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts) - ts) / 1000 AS seconds
    FROM plays
)
SELECT song, artist, count(*) AS judged, count(*) FILTER (seconds / length < 0.5) AS skips,
       skips / count(*) AS skip_rate, avg(least(seconds / length, 1)) AS mean_heard
FROM timed
WHERE song IS NOT NULL AND artist IS NOT NULL AND seconds IS NOT NULL
  AND isfinite(length) AND length > 0
GROUP BY song, artist
