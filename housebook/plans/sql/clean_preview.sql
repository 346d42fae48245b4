SELECT * EXCLUDE (raw, complete, valid_year, year), year AS maintenance_year_int
FROM clean ORDER BY ALL NULLS LAST LIMIT 5
