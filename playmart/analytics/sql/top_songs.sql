-- The 15 most played songs.
SELECT artist, song, count(song) AS users
FROM fact_songplays
GROUP BY ALL
ORDER BY users DESC, song NULLS LAST, artist NULLS LAST
LIMIT 15
