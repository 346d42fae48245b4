WITH cells AS (
    SELECT * FROM houses_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count FROM cells
    WHERE value IS NOT NULL GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
),
totals AS (
    SELECT column_name, count(*) AS rows, count(value) AS filled,
        count(*) FILTER (regexp_full_match(value, '[ \t\r\n\x{A0}]*')) AS blanks,
        count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
    FROM cells GROUP BY column_name
)
SELECT column_name, coalesce(rows, 0) AS row_count, coalesce(rows - filled, 0) AS null_count,
    coalesce(blanks, 0) AS blank_count, coalesce(distinct_values, 0) AS distinct_count,
    max_length, top_value, coalesce(top_count, 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE houses_raw))
LEFT JOIN totals USING (column_name) LEFT JOIN commonest USING (column_name)
