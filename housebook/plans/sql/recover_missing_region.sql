WITH known AS (
    SELECT lower(trim(region, ' ')) AS name, region AS recovered_region FROM houses_raw
    WHERE name <> '' GROUP BY region
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, region) = 1
)
SELECT house_id AS raw_house_id, full_address, recovered_region
FROM houses_raw LEFT JOIN known ON name = lower(trim(split_part(full_address, ',', 1), ' '))
WHERE region IS NULL AND maintenance_year IS NOT NULL AND square IS NOT NULL
    AND full_address IS NOT NULL
