-- Per column, how far the shares of its values move from the stored facts to a delivery.
WITH events AS (
    SELECT true AS stored, level, location, user_agent, artist, hour(start_time)::VARCHAR AS hour
    FROM fact_songplays
    WHERE start_time IS NOT NULL AND user_id <> 0
    UNION ALL
    SELECT false, nullif(level, 'NaN'), nullif(location, 'NaN'), nullif(user_agent, 'NaN'),
           nullif(artist, 'NaN'), hour(epoch_ms(ts))::VARCHAR
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), shares AS (
    SELECT column_name, value,
           count(*) FILTER (stored) / (SELECT count(*) FROM events WHERE stored) AS earlier,
           count(*) FILTER (NOT stored) / (SELECT count(*) FROM events WHERE NOT stored) AS later
    FROM events
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (level, location, user_agent, artist, hour))
    GROUP BY column_name, value
)
SELECT column_name, fsum(abs(later - earlier)) / 2 AS distance,
       fsum(if(earlier = 0, later, 0)) AS unseen_share,
       first(value ORDER BY abs(later - earlier) DESC, value NULLS FIRST) AS top_mover,
       first(later - earlier ORDER BY abs(later - earlier) DESC, value NULLS FIRST) AS share_change
FROM shares
WHERE isfinite(later - earlier)
GROUP BY column_name
