-- Each user's unbroken runs of one level.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), levels AS (
    SELECT * REPLACE (lower(level) AS level) FROM events WHERE lower(level) IN ('free', 'paid')
), latest AS (
    SELECT * FROM levels
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY file_path DESC, line_no DESC) = 1
), changes AS (
    SELECT * FROM latest
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER runs)::INTEGER AS version, level, start_time AS valid_from,
       lead(start_time) OVER runs AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW runs AS (PARTITION BY user_id ORDER BY ts)
