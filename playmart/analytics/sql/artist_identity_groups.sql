-- Artist ids grouped through chains of shared names.
WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(nullif(name, 'NaN'), ' ')), '') AS name
    FROM (SELECT artist_id, name FROM dim_artists
          UNION ALL SELECT artist_id, artist_name FROM song_records)
    WHERE artist_id NOT IN ('', 'NaN')
), reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM named
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reach r JOIN named a ON a.artist_id = r.reached JOIN named b ON b.name = a.name
)
SELECT artist_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY artist_id
