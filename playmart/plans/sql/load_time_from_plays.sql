-- The instants of plays with their calendar fields, weekdays counted from Monday.
WITH instants AS (
    SELECT DISTINCT epoch_ms(ts) AS start_time FROM log_records
    WHERE page = 'NextSong' AND ts BETWEEN -62135596800000 AND 253402300799999
)
SELECT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       week(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
       year(start_time)::INTEGER AS year, (isodow(start_time) - 1)::INTEGER AS weekday
FROM instants
