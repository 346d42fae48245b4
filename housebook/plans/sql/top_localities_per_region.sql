WITH towns AS (
    SELECT region, locality_name, count(*) AS building_count,
        count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share
    FROM clean GROUP BY region, locality_name
)
SELECT region,
    row_number() OVER (PARTITION BY region ORDER BY building_count DESC, locality_name)::INT
        AS place,
    locality_name, building_count, region_share
FROM towns WHERE locality_name IS NOT NULL QUALIFY place <= 10
