-- Each pipe-separated line as a staging row, or with the reason why it doesn't load.
WITH split AS (
    SELECT file_path, line_no, [nullif(field, '\N') FOR field IN string_split(line, '|')] AS f
    FROM delimited_lines
), checked AS (
    SELECT *, CASE
        WHEN len(f) <> 12 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
          OR starts_with(f[1], '0000')
          OR (f[1] IS NOT NULL AND try_cast(f[1] AS TIMESTAMP) IS NULL)
          OR NOT regexp_full_match(f[2], '\d{1,18}')
          OR NOT regexp_full_match(f[4], '\d{1,18}')
          OR NOT regexp_full_match(f[12], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN 'bad_value' END AS reason
    FROM split
)
SELECT file_path, line_no, f[1]::TIMESTAMP AS start_time, f[2]::BIGINT AS user_id, f[3] AS level,
       f[4]::BIGINT AS session_id, f[5] AS location, f[6] AS user_agent, f[7] AS first_name,
       f[8] AS last_name, f[9] AS gender, f[10] AS song, f[11] AS artist, f[12]::DOUBLE AS length,
       reason
FROM (SELECT * REPLACE (CASE WHEN reason IS NULL THEN f END AS f) FROM checked)
