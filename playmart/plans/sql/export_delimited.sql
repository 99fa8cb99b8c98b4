-- The cleaned events, as they must come back from a delimited export.
SELECT epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS start_time,
       nullif(nullif(user_id, 'NaN'), '\N') AS user_id, nullif(nullif(level, 'NaN'), '\N') AS level,
       session_id, nullif(nullif(location, 'NaN'), '\N') AS location,
       nullif(nullif(user_agent, 'NaN'), '\N') AS user_agent,
       nullif(nullif(first_name, 'NaN'), '\N') AS first_name,
       nullif(nullif(last_name, 'NaN'), '\N') AS last_name,
       nullif(nullif(gender, 'NaN'), '\N') AS gender, nullif(nullif(song, 'NaN'), '\N') AS song,
       nullif(nullif(artist, 'NaN'), '\N') AS artist, if(isnan(length), NULL, length) AS length
FROM log_records
WHERE log_records.user_id IS DISTINCT FROM ''
