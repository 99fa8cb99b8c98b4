-- Plays by weekday, hour and the level of their user's last play.
WITH plays AS (
    SELECT file_path, line_no, ts, try_cast(user_id AS BIGINT) AS id, nullif(level, 'NaN') AS level,
           nullif(song, 'NaN') AS song, nullif(artist, 'NaN') AS artist,
           if(isnan(length), NULL, length) AS length
    FROM log_records
    WHERE page = 'NextSong' AND regexp_full_match(user_id, '[0-9]{1,18}')
      AND ts BETWEEN -62135596800000 AND 253402300799999
), users AS (
    SELECT id, level FROM plays
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path DESC, line_no DESC) = 1
), facts AS (
    SELECT id, epoch_ms(ts) AS start_time,
           EXISTS (FROM dim_songs JOIN dim_artists USING (artist_id)
                   WHERE title = song AND name = artist AND duration = length) AS is_matched
    FROM plays
    QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY file_path, line_no) = 1
)
SELECT (isodow(start_time) - 1)::INTEGER AS weekday, hour(start_time)::INTEGER AS hour, level,
       count(*) AS plays, count(DISTINCT id) AS listeners, count(*) FILTER (is_matched) AS matched
FROM facts JOIN users USING (id)
GROUP BY ALL
