SELECT DISTINCT change_id, changed_at, CASE
        WHEN NOT coalesce(
            change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL AND house_id > 0, false)
            THEN 'invalid'
        WHEN change_kind = 'delete' THEN 'delete'
        WHEN NOT complete THEN 'incomplete'
        WHEN year >= 1970 AND coalesce(population, 0) >= 0 THEN 'publish'
        ELSE 'withheld' END AS outcome,
    house_id, year AS year_built, square, population, region
FROM parsed_changes
