-- Each artist's ten closest artists by shared sessions, from all pairs.
WITH heard AS (
    SELECT DISTINCT try_cast(user_id AS BIGINT) AS user_id, session_id, artist
    FROM log_records
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND artist NOT IN ('', 'NaN')
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions FROM heard
), pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM sized a JOIN sized b USING (user_id, session_id)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER closest)::INTEGER AS position, related_artist, shared_sessions,
       similarity
FROM pairs
WINDOW closest AS (PARTITION BY artist ORDER BY similarity DESC, related_artist)
QUALIFY position <= 10
