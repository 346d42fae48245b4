WITH cells AS (
    SELECT file_id, record_no, unnest(header) AS column_name,
        nullif(unnest(fields[:len(header)]), '') AS value
    FROM file_records
),
types AS (
    SELECT column_name, CASE
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+'))
            AND count(TRY_CAST(value AS INT)) = count(value) THEN 'int'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+'))
            AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '(?i)[\x00-\x20]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)'
            || '(e[+-]?[0-9]+)?|inf|infinity)|nan)[\x00-\x20]*')) THEN 'double'
        ELSE 'string' END AS data_type
    FROM cells GROUP BY column_name
)
SELECT file_id, record_no, column_name, data_type,
    CASE WHEN data_type IN ('int', 'bigint') THEN TRY_CAST(value AS BIGINT) END AS int_value,
    CASE WHEN data_type = 'double'
        THEN TRY_CAST(regexp_replace(value, '[\x00-\x20]', '', 'g') AS DOUBLE) END AS double_value,
    CASE WHEN data_type = 'string' THEN value END AS text_value
FROM cells JOIN types USING (column_name)
WHERE value IS NOT NULL
