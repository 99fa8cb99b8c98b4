-- Each listener's plays, artists, favourite artist, usual hour, days and longest streak.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), plays AS (
    SELECT user_id, CASE WHEN artist NOT IN ('', 'NaN') THEN artist END AS artist,
           hour(start_time)::INTEGER AS hour, start_time::DATE AS day
    FROM events WHERE page = 'NextSong'
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY file_path, line_no) = 1
), counted AS (
    SELECT *, count(artist) OVER (PARTITION BY user_id, artist) AS artist_plays,
           count(*) OVER (PARTITION BY user_id, hour) AS hour_plays,
           day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS streak
    FROM plays
)
SELECT user_id, count(*) AS plays, count(DISTINCT artist) AS artists,
       first(artist ORDER BY artist_plays DESC, artist) AS top_artist,
       first(hour ORDER BY hour_plays DESC, hour) AS peak_hour,
       count(DISTINCT day) AS active_days, max(streak_days) AS longest_streak
FROM (SELECT *, count(DISTINCT day) OVER (PARTITION BY user_id, streak) AS streak_days FROM counted)
GROUP BY user_id
