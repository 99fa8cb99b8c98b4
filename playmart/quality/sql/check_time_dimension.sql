-- Per date, the facts without a time row and the time rows that are idle or miscalculated.
WITH judged AS (
    SELECT start_time, weekday,
           [hour, day, week, month, year] IS NOT DISTINCT FROM [
               hour(start_time), day(start_time), week(start_time), month(start_time),
               year(start_time)
           ] AS others_right
    FROM dim_time
), marked AS (
    SELECT start_time, true AS is_time_row,
           NOT EXISTS (FROM fact_songplays f WHERE f.start_time = judged.start_time) AS idle,
           others_right AND weekday IS NOT DISTINCT FROM dayofweek(start_time) AS from_sunday,
           others_right AND weekday IS NOT DISTINCT FROM isodow(start_time) - 1 AS from_monday
    FROM judged
    UNION ALL BY NAME
    SELECT start_time, false AS is_time_row
    FROM fact_songplays ANTI JOIN dim_time USING (start_time)
    WHERE start_time IS NOT NULL
)
SELECT start_time::DATE AS event_date,
       count(*) FILTER (is_time_row) AS time_rows,
       count(*) FILTER (NOT is_time_row) AS facts_without_time,
       count(*) FILTER (idle) AS rows_without_facts,
       count(*) FILTER (from_monday) AS monday_first_rows,
       count(*) FILTER (NOT from_sunday AND NOT from_monday) AS wrong_rows
FROM marked
GROUP BY event_date
