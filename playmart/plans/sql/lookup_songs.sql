-- Each delivered play with its lowest matching stored song and the number of matches.
SELECT file_path, line_no, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id,
       count(song_id) AS candidates
FROM log_records
LEFT JOIN (SELECT * FROM dim_songs JOIN dim_artists USING (artist_id))
    ON title = nullif(song, 'NaN') AND name = nullif(artist, 'NaN')
   AND duration = length AND NOT isnan(length)
WHERE page = 'NextSong'
GROUP BY file_path, line_no
