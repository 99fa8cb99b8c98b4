-- The seven tables of a reset warehouse, with the rows that each held before.
SELECT *, 0::BIGINT AS rows_after
FROM (VALUES
    ('staging_songs', 'song_id,title,artist_id,year,duration,name,location,latitude,longitude',
     NULL),
    ('staging_events', 'start_time,user_id,level,session_id,location,user_agent,'
                       || 'first_name,last_name,gender,song,artist,length', NULL),
    ('songplays', 'start_time,user_id,level,song_id,artist_id,session_id,location,user_agent,'
                  || 'song,artist', (SELECT count(*) FROM fact_songplays)),
    ('time', 'start_time,hour,day,week,month,year,weekday', (SELECT count(*) FROM dim_time)),
    ('users', 'user_id,first_name,last_name,gender,level', (SELECT count(*) FROM dim_users)),
    ('songs', 'song_id,title,artist_id,year,duration', (SELECT count(*) FROM dim_songs)),
    ('artists', 'artist_id,name,location,latitude,longitude', (SELECT count(*) FROM dim_artists))
) AS listed (table_name, column_names, rows_before)
