SELECT house_key, unnest(raw), source_rows FROM (
    SELECT house_id AS house_key, raw, count(*) OVER (PARTITION BY house_id) AS source_rows
    FROM clean WHERE house_id > 0
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY
        valid_year IS NULL, NOT coalesce(isfinite(square) AND square > 0, false),
        list_count([raw.latitude, raw.longitude, raw.population, locality_name, address,
            raw.communal_service_id, description]) DESC,
        raw.house_id, raw.latitude, raw.longitude, maintenance_year, raw.square, raw.population,
        region, locality_name, address, full_address, raw.communal_service_id, description) = 1
)
