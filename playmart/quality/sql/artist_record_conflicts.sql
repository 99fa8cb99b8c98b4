-- The artists whose delivered records disagree on a name or a location.
WITH stated AS (
    SELECT artist_id, file_path, line_no, unnest(['artist_name', 'artist_location']) AS attribute,
           unnest([nullif(artist_name, 'NaN'), nullif(artist_location, 'NaN')]) AS value
    FROM song_records
    WHERE artist_id <> 'NaN' AND song_id IS DISTINCT FROM ''
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id, attribute, value) AS n,
           first_value(value) OVER (PARTITION BY artist_id, attribute
                                    ORDER BY file_path, line_no) AS kept
    FROM stated
)
SELECT artist_id, attribute, count(DISTINCT [value]) AS variants, min(kept) AS kept_value,
       first(value ORDER BY n DESC, value) AS commonest_value,
       count(*) FILTER (value IS DISTINCT FROM kept) AS differing_records
FROM compared
GROUP BY artist_id, attribute
HAVING variants > 1
