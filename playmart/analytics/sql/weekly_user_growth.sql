-- Each week's users as new, retained or returned, and those of the week before who stayed away.
WITH weeks AS (
    SELECT try_cast(user_id AS BIGINT) AS user_id, date_trunc('week', epoch_ms(ts))::DATE AS week
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
    UNION
    SELECT user_id, date_trunc('week', start_time)::DATE FROM fact_songplays
    WHERE start_time IS NOT NULL AND user_id <> 0
), counted AS (
    SELECT week, count(*) AS active,
           count(*) FILTER ((user_id, week) IN (SELECT user_id, min(week) FROM weeks GROUP BY ALL))
               AS new,
           count(*) FILTER ((user_id, week - 7) IN (FROM weeks)) AS retained
    FROM weeks
    GROUP BY week
)
SELECT coalesce(this.week, earlier.week + 7) AS week_start,
       coalesce(this.active, 0) AS active_users, coalesce(this.new, 0) AS new_users,
       coalesce(this.retained, 0) AS retained_users,
       active_users - new_users - retained_users AS returned_users,
       coalesce(earlier.active, 0) - retained_users AS lapsed_users
FROM counted this
FULL JOIN counted earlier ON earlier.week = this.week - 7
WHERE week_start <= (SELECT max(week) FROM weeks)
