-- The three catalogue artists with the most listeners in each location.
WITH tallies AS (
    SELECT f.location, artist_id, name, count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM fact_songplays f JOIN dim_artists USING (artist_id)
    WHERE user_id IS NOT NULL AND f.location <> ''
    GROUP BY ALL
)
SELECT location, (row_number() OVER best)::INTEGER AS position, artist_id, name, listeners, plays
FROM tallies
WINDOW best AS (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id)
QUALIFY position <= 3
