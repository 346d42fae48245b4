WITH known AS (
    SELECT lower(trim(region, ' ')) AS name, region AS recovered FROM houses_raw
    WHERE name <> '' GROUP BY region
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, region) = 1
),
spellings AS (
    SELECT place, spelling, count(*) AS row_count, trim(regexp_replace(
        replace(lower(spelling), 'ё', 'е'), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS normal_form
    FROM houses_raw UNPIVOT (spelling FOR place IN (region, locality_name))
    GROUP BY place, spelling
),
preferred AS (
    SELECT place, spelling, first_value(spelling)
        OVER (PARTITION BY place, normal_form ORDER BY row_count DESC, spelling) AS better
    FROM spellings WHERE normal_form <> ''
),
readings AS (
    SELECT *, [TRY_CAST(replace(regexp_extract(
            lower(regexp_replace(written, '[ \t\x{A0}\x{202F}]', '', 'g')), '^(?:около|примерно|~)?'
            || '(-?\d+(?:\.\d+|,\d\d?|,\d{4,})?)(?:м²|м2|кв\.?м\.?|чел\.?)?$', 1), ',', '.') AS DOUBLE)
            FOR written IN [raw.latitude, raw.longitude, raw.square, raw.population]] AS meant,
        TRY_CAST(regexp_extract(
            lower(regexp_replace(maintenance_year, '[ \t\x{A0}\x{202F}]', '', 'g')),
            '^\+?(?:\d{4}[-–—/])?(\d{4})(?:[.,]0+|гг?\.?|год)?$', 1) AS INT) AS meant_year
    FROM parsed LEFT JOIN known ON name = lower(trim(split_part(full_address, ',', 1), ' '))
),
corrected AS (
    SELECT r.*, struct_pack(
        latitude := coalesce(latitude, meant[1]),
        longitude := coalesce(longitude, meant[2]),
        year_built := coalesce(valid_year, CASE WHEN meant_year BETWEEN 1800 AND 2025 THEN meant_year END),
        square := coalesce(square, meant[3]),
        population := coalesce(population, CASE WHEN abs(meant[4]) < 2147483648 THEN trunc(meant[4])::INT END),
        region := coalesce(regions.better, region, recovered),
        locality_name := coalesce(towns.better, locality_name)) AS fixed
    FROM readings r
    LEFT JOIN preferred regions ON regions.place = 'region' AND regions.spelling = coalesce(region, recovered)
    LEFT JOIN preferred towns ON towns.place = 'locality_name' AND towns.spelling = locality_name
    WHERE house_id > 0 AND maintenance_year IS NOT NULL AND raw.square IS NOT NULL
        AND full_address IS NOT NULL AND coalesce(region, recovered) IS NOT NULL
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY house_id) AS source_rows FROM corrected
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY
        fixed.year_built IS NULL, NOT coalesce(isfinite(fixed.square) AND fixed.square > 0, false),
        list_count([raw.latitude, raw.longitude, raw.population, region, locality_name, address,
            raw.communal_service_id, description]) DESC,
        raw.house_id, raw.latitude, raw.longitude, maintenance_year, raw.square, raw.population,
        region, locality_name, address, full_address, raw.communal_service_id, description) = 1
)
SELECT house_id, unnest(fixed), address, full_address, communal_service_id, description, source_rows,
    concat_ws(',',
        CASE WHEN fixed.latitude IS DISTINCT FROM latitude THEN 'latitude' END,
        CASE WHEN fixed.locality_name <> locality_name THEN 'locality_name' END,
        CASE WHEN fixed.longitude IS DISTINCT FROM longitude THEN 'longitude' END,
        CASE WHEN fixed.year_built IS DISTINCT FROM valid_year THEN 'maintenance_year' END,
        CASE WHEN fixed.population IS DISTINCT FROM population THEN 'population' END,
        CASE WHEN fixed.region IS DISTINCT FROM region THEN 'region' END,
        CASE WHEN fixed.square IS DISTINCT FROM square THEN 'square' END) AS corrected_columns
FROM winners
