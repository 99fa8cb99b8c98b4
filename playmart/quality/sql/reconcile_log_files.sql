-- What a bulk load does with each log file's records.
WITH keyed AS (
    SELECT file_path, line_no, try_cast(user_id AS BIGINT) AS user_id, epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
      AND coalesce(length(rtrim(nullif(level, 'NaN'), ' ')), 0) <= 32
      AND coalesce(length(rtrim(nullif(first_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(last_name, 'NaN'), ' ')), 0) <= 64
      AND coalesce(length(rtrim(nullif(gender, 'NaN'), ' ')), 0) <= 1
), offered AS (
    SELECT file_path, line_no, CASE
        WHEN EXISTS (FROM fact_songplays f
                     WHERE f.user_id = k.user_id AND f.start_time = k.start_time) THEN 'stored'
        WHEN row_number() OVER (PARTITION BY user_id, start_time ORDER BY file_path, line_no) > 1
        THEN 'duplicate' ELSE 'added' END AS fate
    FROM keyed k
)
SELECT file_path, count(*) AS records,
       count(*) FILTER (user_id = '') AS logged_out,
       count(*) FILTER (fate IS NULL AND user_id IS DISTINCT FROM '') AS rejected,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'duplicate') AS duplicate,
       count(*) FILTER (fate = 'added') AS added
FROM log_records LEFT JOIN offered USING (file_path, line_no)
GROUP BY file_path
