-- Every fact beside the values of its four dimensions.
SELECT f.start_time, f.user_id, f.session_id, f.level, f.location, f.song_id, f.artist_id,
       u.gender, s.title, s.duration, a.name AS artist_name, a.location AS artist_location,
       t.year, t.month, t.day, t.hour, t.weekday
FROM fact_songplays f
LEFT JOIN dim_users u ON u.user_id = f.user_id
LEFT JOIN dim_songs s ON s.song_id = f.song_id
LEFT JOIN dim_artists a ON a.artist_id = f.artist_id
LEFT JOIN dim_time t ON t.start_time = f.start_time
