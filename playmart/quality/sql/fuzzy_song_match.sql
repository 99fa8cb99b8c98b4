-- Each played song's closest delivered song of the same artist.
WITH plays AS (
    SELECT nullif(song, 'NaN') AS song, nullif(artist, 'NaN') AS artist,
           if(isnan(length), NULL, length) AS length
    FROM log_records WHERE page = 'NextSong'
), songs AS (
    SELECT file_path, line_no, song_id, nullif(title, 'NaN') AS title,
           nullif(artist_name, 'NaN') AS artist_name,
           if(isnan(duration), NULL, duration) AS duration
    FROM song_records WHERE song_id NOT IN ('', 'NaN')
), played AS (
    SELECT song, artist, length, count(*) AS plays FROM plays
    WHERE song IS NOT NULL AND artist IS NOT NULL AND isfinite(length)
    GROUP BY ALL
), paired AS (
    SELECT song, artist, length, song_id, abs(duration - length) AS gap,
           regexp_extract_all(lower(trim(song, ' ')), '(?s).') AS a,
           regexp_extract_all(lower(trim(title, ' ')), '(?s).') AS b,
           list_distinct(a || b) AS letters
    FROM played JOIN songs ON lower(trim(artist, ' ')) = lower(trim(artist_name, ' '))
    WHERE abs(duration - length) <= 2 AND title IS NOT NULL
), measured AS (
    -- DuckDB counts edits in bytes, so each code point is first given a one-byte stand-in.
    SELECT *, levenshtein(
        concat(array_to_string([chr(list_position(letters, c)) FOR c IN a], '')),
        concat(array_to_string([chr(list_position(letters, c)) FOR c IN b], ''))
    )::INTEGER AS edits
    FROM paired
)
SELECT song, artist, length, plays, song_id, edits
FROM played LEFT JOIN (FROM measured WHERE edits <= 2) USING (song, artist, length)
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY edits, gap, song_id) = 1
