SELECT unnest(raw), reason FROM (
    SELECT raw, CASE
        WHEN raw.maintenance_year IS NULL THEN 'missing_year'
        WHEN raw.square IS NULL THEN 'missing_square'
        WHEN region IS NULL THEN 'missing_region'
        WHEN full_address IS NULL THEN 'missing_full_address'
        WHEN valid_year IS NULL THEN 'invalid_year'
        WHEN valid_year < 1970 THEN 'before_1970'
        WHEN house_id < 0 OR population < 0 THEN 'negative_value' END AS reason
    FROM parsed
)
WHERE reason IS NOT NULL
