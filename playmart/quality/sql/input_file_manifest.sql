-- The JSON files of both sources in load order, with their lines and bytes.
WITH raw AS (
    SELECT 'songs' AS source, * FROM song_lines UNION ALL SELECT 'logs', * FROM log_lines
)
SELECT source, file_path,
       row_number() OVER (PARTITION BY source ORDER BY file_path) AS file_no,
       count(*) OVER (PARTITION BY source) AS files_found,
       count(*) AS lines, sum(strlen(line) + 1)::BIGINT AS bytes
FROM raw
WHERE ends_with(file_path, '.json')
GROUP BY source, file_path
