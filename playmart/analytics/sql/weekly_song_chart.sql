-- Each week's 15 most played songs, with their position a week earlier.
WITH plays AS (
    SELECT DISTINCT start_time, user_id, song, artist,
           date_trunc('week', start_time)::DATE AS week_start
    FROM fact_songplays
    WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
), ranked AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start
                              ORDER BY count(*) DESC, song, artist) AS position,
           song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM plays GROUP BY week_start, song, artist
)
SELECT r.*, p.position AS previous_position
FROM ranked r
LEFT JOIN ranked p ON p.week_start = r.week_start - 7 AND p.song = r.song AND p.artist = r.artist
WHERE r.position <= 15
