-- Each user's facts, cut into visits at pauses of more than 30 minutes.
WITH pauses AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS pause
    FROM fact_songplays WHERE start_time IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY start_time) AS visit_no
    FROM pauses
)
SELECT user_id, visit_no, min(start_time) AS started, max(start_time) AS ended,
       count(DISTINCT start_time) AS instants, count(DISTINCT session_id) AS app_sessions
FROM numbered
GROUP BY ALL
