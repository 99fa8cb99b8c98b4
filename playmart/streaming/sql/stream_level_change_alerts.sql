-- The level changes among the events that are newer than all that arrived before them.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), levels AS (
    SELECT * REPLACE (lower(level) AS level) FROM events WHERE lower(level) IN ('free', 'paid')
), accepted AS (
    SELECT * FROM levels
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY user_id ORDER BY file_path, line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT user_id, start_time AS changed_at,
       lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS old_level, level AS new_level
FROM accepted
QUALIFY old_level <> new_level
