-- The foreign key values that their parent table lacks.
SELECT 'fact_songplays' AS table_name, 'user_id' AS column_name,
       user_id::VARCHAR AS missing_value, count(*) AS row_count
FROM fact_songplays ANTI JOIN dim_users USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'fact_songplays' AS table_name, 'song_id' AS column_name,
       song_id::VARCHAR AS missing_value, count(*) AS row_count
FROM fact_songplays ANTI JOIN dim_songs USING (song_id) WHERE song_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'fact_songplays' AS table_name, 'artist_id' AS column_name,
       artist_id::VARCHAR AS missing_value, count(*) AS row_count
FROM fact_songplays ANTI JOIN dim_artists USING (artist_id) WHERE artist_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dim_songs' AS table_name, 'artist_id' AS column_name,
       artist_id::VARCHAR AS missing_value, count(*) AS row_count
FROM dim_songs ANTI JOIN dim_artists USING (artist_id) WHERE artist_id IS NOT NULL GROUP BY ALL
