-- Why played songs miss the delivered catalogue.
WITH plays AS (
    SELECT nullif(song, 'NaN') AS song, nullif(artist, 'NaN') AS artist,
           if(isnan(length), NULL, length) AS length
    FROM log_records WHERE page = 'NextSong'
), songs AS (
    SELECT file_path, line_no, song_id, nullif(title, 'NaN') AS title,
           nullif(artist_name, 'NaN') AS artist_name,
           if(isnan(duration), NULL, duration) AS duration
    FROM song_records WHERE song_id NOT IN ('', 'NaN')
), explained AS (
    SELECT song, artist, CASE
        WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'incomplete'
        WHEN EXISTS (FROM songs WHERE title = song AND artist_name = artist) THEN 'length_differs'
        WHEN EXISTS (FROM songs
                     WHERE lower(trim(title, ' ')) = lower(trim(song, ' '))
                       AND lower(trim(artist_name, ' ')) = lower(trim(artist, ' '))) THEN 'spelling'
        WHEN EXISTS (FROM songs WHERE title = song) THEN 'other_artist'
        ELSE 'unknown_title' END AS reason
    FROM plays ANTI JOIN songs ON title = song AND artist_name = artist AND duration = length
)
SELECT song, artist, reason, count(*) AS plays FROM explained GROUP BY ALL
