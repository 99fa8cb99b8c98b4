-- Per star table and column, how the bulk load and the plays-only load of one delivery differ.
WITH offered_events AS (
    SELECT true AS bulk, * FROM log_records WHERE user_id IS DISTINCT FROM ''
    UNION ALL
    SELECT false, * FROM log_records
    WHERE page = 'NextSong' AND ts BETWEEN -62135596800000 AND 253402300799999
), offered_songs AS (
    SELECT true AS bulk, * FROM song_records WHERE song_id IS DISTINCT FROM ''
    UNION ALL
    SELECT false, * FROM song_records QUALIFY line_no = min(line_no) OVER (PARTITION BY file_path)
), staged_events AS (
    SELECT bulk, row_number() OVER (ORDER BY file_path, line_no) AS arrival,
           epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS start_time,
           try_cast(user_id AS BIGINT) AS user_id, session_id,
           if(isnan(length), NULL, length) AS length,
           nullif(COLUMNS('^(level|location|user_agent|.*_name|gender|song|artist)$'), 'NaN')
               AS '\0'
    FROM offered_events
    WHERE coalesce(regexp_full_match(user_id, 'NaN|[0-9]{0,18}'), true)
      AND coalesce(length(rtrim(level, ' ')), 0) <= 32
      AND coalesce(length(rtrim(COLUMNS(['first_name', 'last_name']), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(gender, 'NaN'), ' ')), 0) <= 1
), staged_songs AS (
    SELECT bulk, row_number() OVER (ORDER BY file_path, line_no) AS arrival, year,
           if(isnan(duration), NULL, duration) AS duration,
           if(isnan(artist_latitude), NULL, artist_latitude) AS artist_latitude,
           if(isnan(artist_longitude), NULL, artist_longitude) AS artist_longitude,
           nullif(COLUMNS('^(song_id|title|artist_(id|name|location))$'), 'NaN') AS '\0'
    FROM offered_songs
    WHERE coalesce(length(rtrim(COLUMNS(['song_id', 'artist_id']), ' ')), 0) <= 64
      AND coalesce(length(rtrim(COLUMNS('^(title|artist_name|artist_location)$'), ' ')), 0) <= 256
), artists AS (
    SELECT DISTINCT ON (bulk, artist_id) * FROM staged_songs
    WHERE artist_id IS NOT NULL ORDER BY arrival
), songs AS (
    SELECT DISTINCT ON (bulk, song_id) * FROM staged_songs
    WHERE song_id IS NOT NULL ORDER BY arrival
), candidates (bulk, song, artist, length, song_id, artist_id, place) AS (
    SELECT bulk, title, artist_name, duration, song_id, artist_id, arrival
    FROM staged_songs WHERE bulk AND song_id IS NOT NULL
    UNION ALL
    SELECT bulk, s.title, a.artist_name, s.duration, s.song_id, artist_id, 0
    FROM songs s JOIN artists a USING (bulk, artist_id) WHERE NOT bulk
), songplays AS (
    SELECT DISTINCT ON (bulk, start_time, user_id) *
    FROM staged_events LEFT JOIN candidates USING (bulk, song, artist, length)
    WHERE start_time IS NOT NULL AND user_id >= if(bulk, 1, 0)
    ORDER BY arrival, place, song_id
), users AS (
    SELECT bulk, user_id, first([first_name, last_name, gender] ORDER BY arrival) AS personal,
           first(level ORDER BY if(bulk, arrival, -arrival)) AS level
    FROM staged_events WHERE user_id >= if(bulk, 1, 0) GROUP BY bulk, user_id
), loaded (bulk, table_name, key, fields) AS (
    SELECT bulk, 'artists', artist_id,
           [artist_name, artist_location, artist_latitude::VARCHAR, artist_longitude::VARCHAR]
    FROM artists
    UNION ALL
    SELECT bulk, 'songs', song_id, [title, artist_id, year::VARCHAR, duration::VARCHAR] FROM songs
    UNION ALL
    SELECT DISTINCT bulk, 'time', t::VARCHAR,
           [hour(t), day(t), week(t), month(t), year(t), if(bulk, dayofweek(t), isodow(t) - 1)]
               ::VARCHAR[]
    FROM (SELECT bulk, start_time AS t FROM staged_events) WHERE t IS NOT NULL
    UNION ALL
    SELECT bulk, 'users', user_id::VARCHAR, personal || [level] FROM users
    UNION ALL
    SELECT bulk, 'songplays', concat(start_time, ' ', user_id),
           [level, song_id, artist_id, session_id::VARCHAR, location, user_agent, song, artist]
    FROM songplays
), paired AS (
    SELECT table_name, any_value(fields) FILTER (bulk) AS b, any_value(fields) FILTER (NOT bulk) p,
           count(*) = 2 AS in_both
    FROM loaded GROUP BY table_name, key
), listed AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM (VALUES
        ('artists', ['name', 'location', 'latitude', 'longitude']),
        ('songs', ['title', 'artist_id', 'year', 'duration']),
        ('time', ['hour', 'day', 'week', 'month', 'year', 'weekday']),
        ('users', ['first_name', 'last_name', 'gender', 'level']),
        ('songplays', ['level', 'song_id', 'artist_id', 'session_id', 'location', 'user_agent',
                       'song', 'artist'])
    ) AS star (table_name, names)
)
SELECT table_name, column_name, count(b) FILTER (NOT in_both) AS only_bulk,
       count(p) FILTER (NOT in_both) AS only_plays, count(*) FILTER (in_both) AS shared,
       count(*) FILTER (in_both AND b[place] IS DISTINCT FROM p[place]) AS differing
FROM listed LEFT JOIN paired USING (table_name)
GROUP BY table_name, column_name
