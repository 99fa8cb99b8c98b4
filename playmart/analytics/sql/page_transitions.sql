-- How often each page follows another within a session.
WITH once AS (
    SELECT * FROM log_records
    WHERE session_id IS NOT NULL AND page IS NOT NULL
      AND ts BETWEEN -62135596800000 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY session_id, ts, item_in_session
                               ORDER BY file_path, line_no) = 1
), steps AS (
    SELECT page AS from_page,
           lead(page) OVER (PARTITION BY session_id
                            ORDER BY ts, item_in_session NULLS FIRST) AS to_page
    FROM once
)
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
