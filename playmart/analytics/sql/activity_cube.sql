-- Facts, plays and users by level, gender, weekday and hour, with every subtotal.
SELECT grouping(f.level, gender, weekday, hour)::INTEGER AS rolled_up,
       f.level, gender, weekday, hour,
       count(*) AS facts, count(song) AS plays, count(DISTINCT user_id) AS users
FROM fact_songplays f LEFT JOIN dim_users USING (user_id) LEFT JOIN dim_time USING (start_time)
GROUP BY CUBE (f.level, gender, weekday, hour)
HAVING count(*) > 0
