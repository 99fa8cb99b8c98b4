-- How many keys of each star table are null or repeated.
WITH keyed (table_name, key) AS (
    SELECT 'fact_songplays', start_time || '/' || user_id FROM fact_songplays
    UNION ALL SELECT 'dim_time', start_time::VARCHAR FROM dim_time
    UNION ALL SELECT 'dim_users', user_id::VARCHAR FROM dim_users
    UNION ALL SELECT 'dim_songs', song_id FROM dim_songs
    UNION ALL SELECT 'dim_artists', artist_id FROM dim_artists
), counted AS (
    SELECT table_name, key, count(*) AS n FROM keyed GROUP BY ALL
    UNION ALL
    SELECT unnest(['fact_songplays', 'dim_time', 'dim_users', 'dim_songs', 'dim_artists']), NULL, 0
)
SELECT table_name, sum(n)::BIGINT AS row_count,
       sum(if(key IS NULL, n, 0))::BIGINT AS null_key_rows,
       count(key) FILTER (n > 1) AS repeated_keys,
       sum(if(key IS NULL, 0, n - 1))::BIGINT AS surplus_rows,
       null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM counted
GROUP BY table_name
