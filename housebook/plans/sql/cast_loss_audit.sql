WITH cells AS (
    SELECT region, unnest([
        {column_name: 'house_id', text: raw.house_id, kept: house_id IS NOT NULL},
        {column_name: 'latitude', text: raw.latitude, kept: latitude IS NOT NULL},
        {column_name: 'longitude', text: raw.longitude, kept: longitude IS NOT NULL},
        {column_name: 'maintenance_year', text: maintenance_year, kept: valid_year IS NOT NULL},
        {column_name: 'square', text: raw.square, kept: square IS NOT NULL},
        {column_name: 'population', text: raw.population, kept: population IS NOT NULL},
        {column_name: 'communal_service_id', text: raw.communal_service_id,
            kept: communal_service_id IS NOT NULL}
    ], recursive := true)
    FROM clean
)
SELECT region, column_name, count(*) FILTER (text IS NULL) AS missing_count,
    count(text) FILTER (NOT kept) AS lost_count, count(*) FILTER (kept) AS kept_count,
    lost_count / nullif(count(text), 0) AS lost_share
FROM cells GROUP BY region, column_name
