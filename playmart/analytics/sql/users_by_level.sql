-- The users seen at each level; a null user counts as one.
SELECT count(DISTINCT [user_id]) FILTER (level IS NOT NULL) AS users, level
FROM fact_songplays
GROUP BY level
ORDER BY level NULLS LAST
