-- The songs that a lower id duplicates, with the facts that move and those of the id that stays.
WITH counted AS (
    SELECT *, (SELECT count(*) FROM fact_songplays f WHERE f.song_id = s.song_id) AS facts
    FROM dim_songs s
    WHERE title <> 'NaN' AND artist_id <> 'NaN' AND NOT isnan(duration)
)
SELECT song_id, min(song_id) OVER recording AS kept_song_id, facts AS facts_moved,
       (sum(facts) OVER recording)::BIGINT AS facts_after
FROM counted
WINDOW recording AS (PARTITION BY title, artist_id, duration)
QUALIFY song_id <> kept_song_id
