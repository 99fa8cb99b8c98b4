-- Facts per hour of the day.
SELECT count(hour) AS users, hour
FROM fact_songplays JOIN dim_time USING (start_time)
GROUP BY ALL
ORDER BY hour NULLS LAST
