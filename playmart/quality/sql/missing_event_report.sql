-- Per date on which sessions begin, the event numbers that never arrived.
WITH sessions AS (
    SELECT epoch_ms(min(ts) FILTER (ts BETWEEN -62135596800000 AND 253402300799999))::DATE
               AS session_date,
           count(DISTINCT item_in_session) AS received, max(item_in_session)::BIGINT + 1 AS sent
    FROM log_records
    WHERE session_id IS NOT NULL AND item_in_session >= 0
    GROUP BY session_id
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (received < sent) AS incomplete_sessions,
       sum(received)::BIGINT AS received_events, sum(sent - received)::BIGINT AS missing_events,
       sum(sent - received) / sum(sent) AS missing_share
FROM sessions
GROUP BY session_date
