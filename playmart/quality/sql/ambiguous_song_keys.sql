-- The titles, artists and durations that several delivered song ids share.
WITH plays AS (
    SELECT nullif(song, 'NaN') AS song, nullif(artist, 'NaN') AS artist,
           if(isnan(length), NULL, length) AS length
    FROM log_records WHERE page = 'NextSong'
), songs AS (
    SELECT file_path, line_no, song_id, nullif(title, 'NaN') AS title,
           nullif(artist_name, 'NaN') AS artist_name,
           if(isnan(duration), NULL, duration) AS duration
    FROM song_records WHERE song_id NOT IN ('', 'NaN')
)
SELECT title, artist_name, duration, count(DISTINCT song_id) AS song_ids,
       first(song_id ORDER BY file_path, line_no) AS first_song_id, min(song_id) AS lowest_song_id,
       (SELECT count(*) FROM plays
        WHERE song = title AND artist = artist_name AND length = duration) AS plays
FROM songs
WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
GROUP BY title, artist_name, duration
HAVING song_ids > 1
