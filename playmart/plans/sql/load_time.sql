-- The delivered instants that the time dimension lacks, with their calendar fields.
WITH instants AS (
    SELECT DISTINCT epoch_ms(ts) AS start_time FROM log_records
    WHERE user_id IS DISTINCT FROM '' AND ts BETWEEN -62135596800000 AND 253402300799999
)
SELECT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       week(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
       year(start_time)::INTEGER AS year, dayofweek(start_time)::INTEGER AS weekday
FROM instants ANTI JOIN dim_time USING (start_time)
