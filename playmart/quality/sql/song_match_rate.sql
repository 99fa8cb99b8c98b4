-- Per day, the plays that the delivered and the stored songs resolve.
WITH plays AS (
    SELECT nullif(song, 'NaN') AS song, nullif(artist, 'NaN') AS artist,
           if(isnan(length), NULL, length) AS length, epoch_ms(ts)::DATE AS play_date
    FROM log_records WHERE page = 'NextSong' AND ts BETWEEN -62135596800000 AND 253402300799999
), songs AS (
    SELECT file_path, line_no, song_id, nullif(title, 'NaN') AS title,
           nullif(artist_name, 'NaN') AS artist_name,
           if(isnan(duration), NULL, duration) AS duration
    FROM song_records WHERE song_id NOT IN ('', 'NaN')
), matched AS (
    SELECT play_date,
           EXISTS (FROM songs
                   WHERE title = song AND artist_name = artist AND duration = length) AS delivered,
           EXISTS (FROM dim_songs JOIN dim_artists USING (artist_id)
                   WHERE title = song AND name = artist AND duration = length) AS stored
    FROM plays
)
SELECT play_date, count(*) AS plays, count(*) FILTER (delivered) AS in_delivery,
       count(*) FILTER (stored) AS in_warehouse, count(*) FILTER (delivered OR stored) AS in_either,
       in_either / count(*) AS match_rate
FROM matched
GROUP BY play_date
