WITH served AS (
    SELECT * REPLACE (
            coalesce(nullif(communal_service_id, 'NaN'::DOUBLE), 0) AS communal_service_id),
        count(*) OVER (PARTITION BY region) AS region_rows
    FROM clean
),
main AS (
    SELECT communal_service_id, region AS main_region, count(*) / max(region_rows) AS share
    FROM served GROUP BY communal_service_id, region
    QUALIFY row_number() OVER (PARTITION BY communal_service_id ORDER BY count(*) DESC, region) = 1
)
SELECT communal_service_id, count(*) AS building_count,
    coalesce(sum(square) FILTER (isfinite(square) AND square > 0), 0) AS total_square,
    coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS total_population,
    count(DISTINCT region) AS region_count, main_region, share AS main_region_share
FROM served JOIN main USING (communal_service_id)
GROUP BY communal_service_id, main_region, share
