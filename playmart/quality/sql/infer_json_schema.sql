-- The top-level fields of the raw JSON objects, their types and how often they are filled.
WITH raw AS (
    SELECT 'songs' AS source, * FROM song_lines UNION ALL SELECT 'logs', * FROM log_lines
), objects AS MATERIALIZED (
    SELECT source, line FROM raw
    WHERE ends_with(file_path, '.json')
      AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), fields AS (
    SELECT source, e.key AS field, CASE
        WHEN e.type LIKE '%BIGINT' AND try_cast(e.value AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN e.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
        WHEN e.type = 'OBJECT' THEN 'struct'
        WHEN e.type = 'VARCHAR' THEN 'string'
        WHEN e.type <> 'NULL' THEN lower(e.type) END AS kind
    FROM objects, json_each(line) e
)
SELECT source, field,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(kind) AS filled
FROM fields
GROUP BY source, field
