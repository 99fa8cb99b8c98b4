-- Paid plays per artist in October 2020.
SELECT artist_id, name, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs
FROM fact_songplays JOIN dim_artists USING (artist_id)
WHERE level = 'paid' AND start_time >= '2020-10-01' AND start_time < '2020-11-01'
GROUP BY ALL
