-- Common tables: the stages of one source of register rows. The struct `raw` keeps a row's texts.
trimmed${suffix} AS (
    SELECT * REPLACE (
            regexp_replace(house_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS house_id,
            regexp_replace(latitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS latitude,
            regexp_replace(longitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS longitude,
            regexp_replace(square, '^[\x00-\x20]+|[\x00-\x20]+$| ', '', 'g') AS square,
            regexp_replace(population, '^[\x00-\x20]+|[\x00-\x20]+$| ', '', 'g') AS population,
            regexp_replace(communal_service_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                AS communal_service_id),
        struct_pack(house_id, latitude, longitude, maintenance_year, square, population, region,
            locality_name, address, full_address, communal_service_id, description) AS raw,
        maintenance_year IS NOT NULL AND square IS NOT NULL AND region IS NOT NULL
            AND full_address IS NOT NULL AS complete,
        CASE WHEN regexp_full_match(maintenance_year, '[0-9]{4}(\n|\r|\r\n)?')
            AND maintenance_year[:4] BETWEEN '1800' AND '2025'
            THEN maintenance_year[:4]::INT END AS valid_year
    FROM ${source}
),
parsed${suffix} AS (
    SELECT * REPLACE (
            CASE WHEN regexp_full_match(house_id, ${plain}) THEN TRY_CAST(
                regexp_replace(house_id, '^([+-]?)([0-9]*).*', '\10\2') AS INT) END AS house_id,
            CASE WHEN regexp_full_match(population, ${plain}) THEN TRY_CAST(
                regexp_replace(population, '^([+-]?)([0-9]*).*', '\10\2') AS INT) END AS population,
            CASE WHEN regexp_full_match(latitude, ${floating}) THEN latitude::DOUBLE END
                AS latitude,
            CASE WHEN regexp_full_match(longitude, ${floating}) THEN longitude::DOUBLE END
                AS longitude,
            CASE WHEN regexp_full_match(square, ${floating}) THEN square::DOUBLE END AS square,
            CASE WHEN regexp_full_match(communal_service_id, ${floating})
                THEN communal_service_id::DOUBLE END AS communal_service_id),
        coalesce(valid_year, 1900) AS year
    FROM trimmed${suffix}
),
clean${suffix} AS (SELECT * FROM parsed${suffix} WHERE complete),
measured${suffix} AS (SELECT * FROM clean${suffix} WHERE isfinite(square) AND square > 0),
located${suffix} AS (
    SELECT * FROM clean${suffix}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
projected${suffix} AS (
    SELECT * EXCLUDE (raw, complete, valid_year, year) REPLACE (year AS maintenance_year)
    FROM clean${suffix}
),
filled${suffix} AS (
    SELECT * REPLACE (
        coalesce(house_id, 0) AS house_id,
        coalesce(nullif(latitude, 'NaN'::DOUBLE), 0) AS latitude,
        coalesce(nullif(longitude, 'NaN'::DOUBLE), 0) AS longitude,
        coalesce(nullif(square, 'NaN'::DOUBLE), 0) AS square,
        coalesce(population, 0) AS population,
        coalesce(locality_name, '') AS locality_name,
        coalesce(address, '') AS address,
        coalesce(nullif(communal_service_id, 'NaN'::DOUBLE), 0) AS communal_service_id,
        coalesce(description, '') AS description)
    FROM projected${suffix}
    WHERE maintenance_year BETWEEN 1970 AND 2025
),
shaped${suffix} AS (
    SELECT * REPLACE (maintenance_year::VARCHAR AS maintenance_year) FROM filled${suffix}
),
published${suffix} AS (SELECT * FROM shaped${suffix} WHERE house_id >= 0 AND population >= 0)
