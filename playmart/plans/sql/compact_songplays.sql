-- Per date, the facts that a compaction quarantines, removes and keeps.
SELECT start_time::DATE AS event_date,
       count(*) AS rows_before,
       count(*) FILTER (NOT keyed) AS quarantined,
       count(*) FILTER (keyed) - count(DISTINCT (start_time, user_id)) FILTER (keyed) AS removed,
       count(DISTINCT (start_time, user_id)) FILTER (keyed) AS rows_after
FROM (SELECT *, start_time IS NOT NULL AND user_id IS NOT NULL AS keyed FROM fact_songplays)
GROUP BY event_date
