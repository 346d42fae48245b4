WITH columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_position,
        unnest(header) AS column_name
    FROM file_headers
),
cells AS (
    SELECT columns.*, nullif(fields[column_position], '') AS value
    FROM columns LEFT JOIN file_records USING (file_id)
)
SELECT file_id, column_position, column_name, CASE
    WHEN count(value) = 0 THEN 'string'
    WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+'))
        AND count(TRY_CAST(value AS INT)) = count(value) THEN 'int'
    WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+'))
        AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '(?i)[\x00-\x20]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)'
        || '(e[+-]?[0-9]+)?|inf|infinity)|nan)[\x00-\x20]*')) THEN 'double'
    ELSE 'string' END AS data_type
FROM cells
GROUP BY file_id, column_position, column_name
