SELECT maintenance_year AS raw_year, year AS year_built, valid_year IS NULL AS is_default,
    count(*) AS row_count
FROM parsed GROUP BY ALL
