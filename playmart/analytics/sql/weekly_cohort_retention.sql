-- For the users first seen in each week, how many are active in each later week.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), weeks AS (
    SELECT user_id, date_trunc('week', start_time)::DATE AS week FROM events
    UNION
    SELECT user_id, date_trunc('week', start_time)::DATE FROM fact_songplays
    WHERE start_time IS NOT NULL AND user_id <> 0
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_users
