-- The delivered instants on New York's clock, and how many share each clock time.
WITH instants AS (
    SELECT DISTINCT ts, timezone('America/New_York', timezone('UTC', epoch_ms(ts))) AS start_time
    FROM log_records
    WHERE user_id IS DISTINCT FROM '' AND ts BETWEEN -62135596800000 AND 253402300799999
)
SELECT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       week(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
       year(start_time)::INTEGER AS year, dayofweek(start_time)::INTEGER AS weekday,
       count(*) AS instants
FROM instants
WHERE year(start_time) BETWEEN 1 AND 9999
GROUP BY start_time
