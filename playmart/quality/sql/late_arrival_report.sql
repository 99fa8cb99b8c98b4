-- Records by their date and by how many days later their file arrived.
WITH dated AS (
    SELECT epoch_ms(ts)::DATE AS event_date,
           try_cast(regexp_extract(file_path, '\d{4}-\d\d-\d\d') AS DATE) AS arrived
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
)
SELECT event_date, (arrived - event_date)::INTEGER AS days_late, count(*) AS records,
       sum(count(*)) OVER (PARTITION BY event_date ORDER BY arrived)
           / sum(count(*)) OVER (PARTITION BY event_date) AS complete_share
FROM dated
WHERE arrived IS NOT NULL
GROUP BY event_date, arrived
