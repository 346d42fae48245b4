WITH spellings AS (
    SELECT column_name, spelling, trim(regexp_replace(
        replace(lower(spelling), 'ё', 'е'), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS normal_form,
        count(*) AS row_count
    FROM houses_raw UNPIVOT (spelling FOR column_name IN (region, locality_name))
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (form ORDER BY row_count DESC, spelling) AS preferred_spelling
FROM spellings WHERE normal_form <> ''
WINDOW form AS (PARTITION BY column_name, normal_form)
QUALIFY count(*) OVER form > 1
