WITH labelled AS (
    SELECT house_id, full_address,
        regexp_extract(description, '(?is)(?:^|\PL)этажей:[ \t\x{A0}]*(.*)', 1) AS after_floors,
        regexp_extract(description, '(?is)(?:^|\PL)подъездов:[ \t\x{A0}]*(.*)', 1) AS after_entrances,
        regexp_extract(description, '(?is)(?:^|\PL)стены:(.*)', 1) AS after_walls,
        regexp_extract(description, '(?is)(?:^|\PL)ЖК[ \t\x{A0}]*(.*)', 1) AS after_estate
    FROM clean
)
SELECT house_id, full_address,
    TRY_CAST(regexp_extract(after_floors, '^[0-9]+') AS INTEGER) AS floors,
    TRY_CAST(regexp_extract(after_entrances, '^[0-9]+') AS INTEGER) AS entrances,
    nullif(trim(lower(regexp_extract(after_walls, '^[^.,\r\n]*')), ' ' || chr(9) || chr(160)), '') AS walls,
    nullif(regexp_extract(after_estate, '^"([^"]*)"', 1), '') AS estate
FROM labelled
