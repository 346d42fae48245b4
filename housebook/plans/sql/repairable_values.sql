WITH cells AS (
    SELECT unnest([
        {column_name: 'latitude', raw_text: raw.latitude, kept: latitude IS NOT NULL},
        {column_name: 'longitude', raw_text: raw.longitude, kept: longitude IS NOT NULL},
        {column_name: 'maintenance_year', raw_text: maintenance_year, kept: valid_year IS NOT NULL},
        {column_name: 'square', raw_text: raw.square, kept: square IS NOT NULL},
        {column_name: 'population', raw_text: raw.population, kept: population IS NOT NULL}
    ], recursive := true)
    FROM clean
),
lost AS (
    SELECT column_name, raw_text, count(*) AS row_count,
        lower(regexp_replace(raw_text, '[ \t\x{A0}\x{202F}]', '', 'g')) AS compact
    FROM cells WHERE raw_text IS NOT NULL AND NOT kept GROUP BY ALL
),
readings AS (
    SELECT *, TRY_CAST(CASE WHEN column_name = 'maintenance_year'
        THEN regexp_extract(compact, '^\+?(?:\d{4}[-–—/])?(\d{4})(?:[.,]0+|гг?\.?|год)?$', 1)
        ELSE replace(regexp_extract(compact, '^(?:около|примерно|~)?'
            || '(-?\d+(?:\.\d+|,\d\d?|,\d{4,})?)(?:м²|м2|кв\.?м\.?|чел\.?)?$', 1), ',', '.')
        END AS DOUBLE) AS suggested_value
    FROM lost
)
SELECT column_name, raw_text, suggested_value, row_count FROM readings
WHERE CASE column_name
    WHEN 'maintenance_year' THEN suggested_value BETWEEN 1800 AND 2025
    WHEN 'population' THEN abs(suggested_value) < 2147483648
    ELSE suggested_value IS NOT NULL END
