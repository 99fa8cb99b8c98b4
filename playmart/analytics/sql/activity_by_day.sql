-- Facts per day of the month.
SELECT count(day) AS users, day
FROM fact_songplays JOIN dim_time USING (start_time)
GROUP BY ALL
ORDER BY day NULLS LAST
