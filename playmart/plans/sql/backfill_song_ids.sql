-- The stored plays without ids whose title and artist point to one delivered song.
WITH candidates AS (
    SELECT DISTINCT nullif(title, 'NaN') AS song, nullif(artist_name, 'NaN') AS artist,
           song_id, artist_id
    FROM song_records
    WHERE song_id NOT IN ('', 'NaN') AND artist_id NOT IN ('', 'NaN')
), certain AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY song, artist) = 1
)
SELECT start_time, user_id, song, artist, c.song_id, c.artist_id
FROM fact_songplays f JOIN certain c USING (song, artist)
WHERE f.song_id IS NULL
