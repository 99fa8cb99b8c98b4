-- Each dimension's rows before and after it gains the keys that are referred to but missing.
WITH all_keys (table_name, key, stored) AS (
    SELECT 'artists', artist_id, true FROM dim_artists
    UNION ALL SELECT 'artists', artist_id, false FROM fact_songplays
    UNION ALL SELECT 'artists', artist_id, false FROM dim_songs
    UNION ALL SELECT 'songs', song_id, true FROM dim_songs
    UNION ALL SELECT 'songs', song_id, false FROM fact_songplays
    UNION ALL SELECT 'time', start_time::VARCHAR, true FROM dim_time
    UNION ALL SELECT 'time', start_time::VARCHAR, false FROM fact_songplays
    UNION ALL SELECT 'users', user_id::VARCHAR, true FROM dim_users
    UNION ALL SELECT 'users', user_id::VARCHAR, false FROM fact_songplays
)
SELECT table_name, count(*) FILTER (stored) AS rows_before, count(DISTINCT key) AS rows_after
FROM (VALUES ('artists'), ('songs'), ('time'), ('users')) AS listed (table_name)
LEFT JOIN all_keys USING (table_name)
GROUP BY table_name
