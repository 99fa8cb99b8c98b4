-- The users who reach each step from free to paid listening, in order.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), free_play AS (
    SELECT user_id, min(ts) AS reached FROM events
    WHERE page = 'NextSong' AND level = 'free' GROUP BY user_id
), upgrade_page AS (
    SELECT user_id, min(ts) AS reached FROM events JOIN free_play USING (user_id)
    WHERE page = 'Upgrade' AND ts > reached GROUP BY user_id
), upgrade_submitted AS (
    SELECT user_id, min(ts) AS reached FROM events JOIN upgrade_page USING (user_id)
    WHERE page = 'Submit Upgrade' AND ts > reached GROUP BY user_id
), paid_play AS (
    SELECT user_id, min(ts) AS reached FROM events JOIN upgrade_submitted USING (user_id)
    WHERE page = 'NextSong' AND level = 'paid' AND ts > reached GROUP BY user_id
), steps (step, step_name, users) AS (
    SELECT 1, 'free_play', count(*) FROM free_play
    UNION ALL SELECT 2, 'upgrade_page', count(*) FROM upgrade_page
    UNION ALL SELECT 3, 'upgrade_submitted', count(*) FROM upgrade_submitted
    UNION ALL SELECT 4, 'paid_play', count(*) FROM paid_play
)
SELECT *, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion FROM steps
