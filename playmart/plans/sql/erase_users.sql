-- Rows per table and date, before and after the users without recent activity are erased.
WITH active AS (
    SELECT user_id FROM fact_songplays WHERE start_time >= '2020-12-01' AND user_id IS NOT NULL
    UNION
    SELECT try_cast(user_id AS BIGINT) FROM log_records
    WHERE regexp_full_match(user_id, '[0-9]{1,18}')
      AND ts BETWEEN epoch_ms(TIMESTAMP '2020-12-01') AND 253402300799999
), facts AS (
    SELECT start_time, user_id IS NULL OR user_id IN (FROM active) AS stays FROM fact_songplays
), judged AS (
    SELECT 'songplays' AS table_name, start_time, stays FROM facts
    UNION ALL
    SELECT 'time', start_time, coalesce(bool_or(stays), true)
    FROM dim_time LEFT JOIN facts USING (start_time)
    GROUP BY start_time
    UNION ALL
    SELECT 'users', NULL, user_id IN (FROM active) FROM dim_users
)
SELECT table_name, start_time::DATE AS event_date, count(*) AS rows_before,
       count(*) FILTER (stays) AS rows_after
FROM judged
GROUP BY ALL
