-- The rows of each star table and the non-null values of each of its columns.
SELECT 'fact_songplays' AS table_name, column_name, row_count, non_null
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM fact_songplays)
UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'dim_time' AS table_name, column_name, row_count, non_null
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM dim_time)
UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'dim_users' AS table_name, column_name, row_count, non_null
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM dim_users)
UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'dim_songs' AS table_name, column_name, row_count, non_null
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM dim_songs)
UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'dim_artists' AS table_name, column_name, row_count, non_null
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM dim_artists)
UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
