-- Each artist's share of a month's paid listening, by plays and by listeners' own shares.
WITH tallies AS (
    SELECT date_trunc('month', start_time)::DATE AS month, user_id, artist,
           count(DISTINCT start_time) AS plays
    FROM fact_songplays
    WHERE start_time IS NOT NULL AND user_id <> 0
      AND lower(level) = 'paid' AND artist NOT IN ('', 'NaN')
    GROUP BY ALL
), weighed AS (
    SELECT *, plays / sum(plays) OVER (PARTITION BY month, user_id) AS fee,
           sum(plays) OVER (PARTITION BY month) AS all_plays,
           count(DISTINCT user_id) OVER (PARTITION BY month) AS all_fees
    FROM tallies
)
SELECT month, artist, sum(plays)::BIGINT AS plays, count(*) AS listeners,
       sum(plays) / all_plays AS pro_rata_share, sum(fee) / all_fees AS user_centric_share
FROM weighed
GROUP BY month, artist, all_plays, all_fees
