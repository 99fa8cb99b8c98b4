-- The users whose stored level differs from that of their latest fact with a level.
WITH latest AS (
    SELECT user_id, first(level ORDER BY start_time DESC, level) AS latest_level,
           max(start_time) AS last_seen
    FROM fact_songplays
    WHERE start_time IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, level AS stored_level, latest_level, last_seen
FROM dim_users JOIN latest USING (user_id)
WHERE level IS DISTINCT FROM latest_level
