-- Every row of the five star tables, with exact copies of a fact once.
SELECT DISTINCT 'songplays' AS table_name, * FROM fact_songplays
UNION ALL BY NAME SELECT 'time' AS table_name, * FROM dim_time
UNION ALL BY NAME SELECT 'users' AS table_name, * FROM dim_users
UNION ALL BY NAME SELECT 'songs' AS table_name, * FROM dim_songs
UNION ALL BY NAME SELECT 'artists' AS table_name, * FROM dim_artists
