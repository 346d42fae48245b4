WITH calendar AS (
    SELECT export_date, row_number() OVER days AS day, lead(export_date) OVER days AS next_date
    FROM (SELECT DISTINCT export_date FROM house_exports) WINDOW days AS (ORDER BY export_date)
),
listings AS (
    SELECT *, day - row_number() OVER (PARTITION BY raw ORDER BY day) AS run
    FROM (SELECT DISTINCT raw, export_date FROM parsed_exports) JOIN calendar USING (export_date)
)
SELECT unnest(raw), valid_from, valid_to FROM (
    SELECT raw, min(export_date) AS valid_from, last(next_date ORDER BY day) AS valid_to
    FROM listings GROUP BY raw, run
)
