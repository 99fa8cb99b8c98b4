-- The played songs that get another id from the delivery than from the dimensions after its load.
WITH staged AS (
    SELECT file_path, line_no, nullif(song_id, 'NaN') AS song_id, title, duration,
           nullif(artist_id, 'NaN') AS artist_id, artist_name AS name
    FROM song_records
    WHERE song_id IS DISTINCT FROM ''
      AND coalesce(greatest(length(rtrim(song_id, ' ')), length(rtrim(artist_id, ' '))), 0) <= 64
      AND coalesce(greatest(length(rtrim(title, ' ')), length(rtrim(artist_name, ' ')),
                            length(rtrim(artist_location, ' '))), 0) <= 256
), songs AS (
    SELECT song_id, title, duration, artist_id
    FROM (FROM dim_songs UNION ALL BY NAME FROM staged WHERE song_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path NULLS FIRST, line_no) = 1
), artists AS (
    SELECT artist_id, name
    FROM (FROM dim_artists UNION ALL BY NAME FROM staged)
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path NULLS FIRST, line_no) = 1
), played AS (
    SELECT song, artist, length, count(*) AS plays
    FROM log_records
    WHERE page = 'NextSong' AND song <> 'NaN' AND artist <> 'NaN' AND NOT isnan(length)
    GROUP BY ALL
), compared AS (
    SELECT *,
           (SELECT first(song_id ORDER BY file_path, line_no) FROM staged
            WHERE title = song AND name = artist AND duration = length AND song_id IS NOT NULL
           ) AS delivery_song_id,
           (SELECT min(song_id) FROM songs JOIN artists USING (artist_id)
            WHERE title = song AND name = artist AND duration = length) AS dimension_song_id
    FROM played
)
SELECT * FROM compared WHERE delivery_song_id IS DISTINCT FROM dimension_song_id
