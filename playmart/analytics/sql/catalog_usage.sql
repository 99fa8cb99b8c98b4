-- Per decade of release, the listed songs, those ever played and the biggest hit's share.
WITH songs AS (
    SELECT if(year > 0, year // 10 * 10, NULL) AS decade,
           (SELECT count(*) FROM fact_songplays f WHERE f.song_id = s.song_id) AS played
    FROM dim_songs s
)
SELECT decade, count(*) AS songs, count(*) FILTER (played > 0) AS played_songs,
       sum(played)::BIGINT AS plays, max(played) / nullif(sum(played), 0) AS top_song_share
FROM songs
GROUP BY decade
