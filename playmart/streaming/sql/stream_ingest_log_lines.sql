-- Per log file, the lines that are stored, quarantined and skipped.
WITH sorted AS (
    SELECT file_path, line, CASE
        WHEN trim(line, ' ' || chr(9)) = '' OR regexp_full_match(line, '\s*\{\s*\}\s*')
        THEN 'skipped'
        WHEN NOT json_valid(line) THEN 'quarantined'
        WHEN json_type(line) = 'OBJECT' THEN 'stored'
        ELSE 'quarantined' END AS fate
    FROM log_lines
    WHERE ends_with(file_path, '.json')
)
SELECT file_path, count(*) AS lines, count(*) FILTER (fate = 'stored') AS stored,
       count(*) FILTER (fate = 'quarantined') AS quarantined,
       count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER ((if(fate = 'stored', line, NULL) ->> 'page') = 'NextSong') AS plays
FROM sorted
GROUP BY file_path
