-- The raw lines that a bulk load doesn't read as a record, and why.
WITH raw AS (
    SELECT 'songs' AS source, * FROM song_lines UNION ALL SELECT 'logs', * FROM log_lines
), marked AS (
    SELECT *, min(line_no) FILTER (regexp_full_match(line, '\s*\{\s*\}\s*'))
                  OVER (PARTITION BY source, file_path) AS stop_line
    FROM raw
)
SELECT source, file_path, line_no, CASE
    WHEN NOT ends_with(file_path, '.json') THEN 'ignored_file'
    WHEN line_no > stop_line THEN 'after_stop'
    WHEN line_no = stop_line THEN 'empty_object'
    WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
    WHEN NOT json_valid(line) THEN 'malformed'
    WHEN json_type(line) <> 'OBJECT' THEN 'malformed' END AS reason, line
FROM marked
WHERE reason IS NOT NULL
