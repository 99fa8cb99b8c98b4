-- The start times, users and sessions that occur in more than one fact.
SELECT start_time, user_id, session_id, count(*) AS row_count, count(DISTINCT f) AS versions
FROM fact_songplays f
WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY start_time, user_id, session_id
HAVING count(*) > 1
