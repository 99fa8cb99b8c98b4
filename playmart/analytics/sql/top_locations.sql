-- The 20 locations with the most facts.
SELECT count(location) AS users, location
FROM fact_songplays
GROUP BY ALL
ORDER BY users DESC, location NULLS LAST
LIMIT 20
