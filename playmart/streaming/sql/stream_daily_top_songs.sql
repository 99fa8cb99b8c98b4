-- Each day's 15 most played songs.
WITH events AS (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id), epoch_ms(ts) AS start_time
    FROM log_records
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
      AND regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
), tallies AS (
    SELECT start_time::DATE AS play_date, song, artist, count(DISTINCT (user_id, ts)) AS plays
    FROM events
    WHERE page = 'NextSong' AND song NOT IN ('', 'NaN') AND artist NOT IN ('', 'NaN')
    GROUP BY ALL
)
SELECT play_date, (row_number() OVER chart)::INTEGER AS position, song, artist, plays
FROM tallies
WINDOW chart AS (PARTITION BY play_date ORDER BY plays DESC, song, artist)
QUALIFY position <= 15
