-- The stored artists, and the first delivered record of each unseen one.
WITH delivered AS (
    SELECT file_path, line_no, nullif(song_id, 'NaN') AS song_id, nullif(title, 'NaN') AS title,
           nullif(artist_id, 'NaN') AS artist_id, year,
           if(isnan(duration), NULL, duration) AS duration, nullif(artist_name, 'NaN') AS name,
           nullif(artist_location, 'NaN') AS location,
           if(isnan(artist_latitude), NULL, artist_latitude) AS latitude,
           if(isnan(artist_longitude), NULL, artist_longitude) AS longitude
    FROM song_records
    WHERE song_id IS DISTINCT FROM ''
)
SELECT *, false AS added FROM dim_artists
UNION ALL
SELECT artist_id, name, location, latitude, longitude, true
FROM delivered ANTI JOIN dim_artists USING (artist_id)
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) = 1
