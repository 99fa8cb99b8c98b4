-- The delivered songs that the dimension lacks, with their artist's final name.
WITH delivered AS (
    SELECT file_path, line_no, nullif(song_id, 'NaN') AS song_id, nullif(title, 'NaN') AS title,
           nullif(artist_id, 'NaN') AS artist_id, year,
           if(isnan(duration), NULL, duration) AS duration, nullif(artist_name, 'NaN') AS name,
           nullif(artist_location, 'NaN') AS location,
           if(isnan(artist_latitude), NULL, artist_latitude) AS latitude,
           if(isnan(artist_longitude), NULL, artist_longitude) AS longitude
    FROM song_records
    WHERE song_id IS DISTINCT FROM ''
), artists AS (
    SELECT artist_id, name FROM dim_artists
    UNION ALL
    SELECT artist_id, name FROM delivered
    ANTI JOIN dim_artists USING (artist_id) WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) = 1
), songs AS (
    SELECT * FROM delivered ANTI JOIN dim_songs USING (song_id) WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1
)
SELECT song_id, title, artist_id, year, duration, artists.name AS artist_name
FROM songs LEFT JOIN artists USING (artist_id)
