-- Common tables: the delivered files, decoded and cut into records and fields.
file_units AS (
    SELECT file_id, CASE WHEN starts_with(hex(content), 'FFFE')
        THEN regexp_replace(hex(content), '(..)(..)', '\2\1', 'g') ELSE hex(content) END AS units
    FROM house_files
),
file_texts AS (
    SELECT file_id, array_to_string(list_transform(
        regexp_extract_all(regexp_replace(units, '^FEFF', ''), 'D[89AB].{6}|....'),
        lambda u: chr(CASE WHEN length(u) = 4 THEN ('0x' || u)::INT
            ELSE (('0x' || u[:4])::INT - 55296) * 1024 + ('0x' || u[5:])::INT - 56320 + 65536 END)
    ), '') AS text
    FROM file_units
    WHERE regexp_full_match(units, '(?:[^D]...|D[0-7]..|D[89AB]..D[C-F]..)*')
),
file_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT file_id, regexp_extract_all(text || chr(10), '(?:"[^"]*"|[^"\n])*\n') AS lines
          FROM file_texts)
),
file_rows AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_number) - 1 AS record_no,
        list_transform(
            regexp_extract_all(
                ',' || regexp_replace(line, '\r?\n$', ''), ',((?:"[^"]*"|[^",])*)', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM file_lines
    WHERE NOT regexp_full_match(line, '\r?\n')
),
file_headers AS (
    SELECT file_id, fields AS header FROM file_rows
    WHERE record_no = 0 AND list_has_any(fields, [
        'house_id', 'latitude', 'longitude', 'maintenance_year', 'square', 'population', 'region',
        'locality_name', 'address', 'full_address', 'communal_service_id', 'description'])
),
file_records AS (
    SELECT file_id, record_no, header, fields FROM file_rows JOIN file_headers USING (file_id)
    WHERE record_no > 0
),
file_houses AS (
    SELECT file_id,
        nullif(fields[list_position(header, 'house_id')], '') AS house_id,
        nullif(fields[list_position(header, 'latitude')], '') AS latitude,
        nullif(fields[list_position(header, 'longitude')], '') AS longitude,
        nullif(fields[list_position(header, 'maintenance_year')], '') AS maintenance_year,
        nullif(fields[list_position(header, 'square')], '') AS square,
        nullif(fields[list_position(header, 'population')], '') AS population,
        nullif(fields[list_position(header, 'region')], '') AS region,
        nullif(fields[list_position(header, 'locality_name')], '') AS locality_name,
        nullif(fields[list_position(header, 'address')], '') AS address,
        nullif(fields[list_position(header, 'full_address')], '') AS full_address,
        nullif(fields[list_position(header, 'communal_service_id')], '') AS communal_service_id,
        nullif(fields[list_position(header, 'description')], '') AS description
    FROM file_records
)
