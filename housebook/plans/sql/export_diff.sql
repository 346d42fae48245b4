WITH calendar AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date
    FROM (SELECT DISTINCT export_date FROM house_exports)
),
sides AS (
    SELECT calendar.export_date, house_id, raw, listed.export_date = calendar.export_date AS is_now
    FROM calendar JOIN parsed_exports listed
        ON listed.export_date IN (calendar.export_date, previous_date)
    WHERE previous_date IS NOT NULL AND house_id > 0
),
one_sided_rows AS (
    SELECT export_date, house_id FROM sides GROUP BY export_date, house_id, raw
    HAVING count(DISTINCT is_now) = 1
),
one_sided_values AS (
    SELECT DISTINCT export_date, id AS house_id, name
    FROM (SELECT export_date, house_id AS id, is_now, unnest(raw) FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (export_date, id, is_now))))
    GROUP BY export_date, id, name, value HAVING count(DISTINCT is_now) = 1
),
changed AS (
    SELECT export_date, house_id, string_agg(name, ',' ORDER BY name) AS names
    FROM one_sided_values GROUP BY ALL
)
SELECT export_date, house_id,
    CASE WHEN bool_and(is_now) THEN 'added' WHEN bool_or(is_now) THEN 'changed' ELSE 'removed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN coalesce(max(names), '') END AS changed_columns
FROM sides SEMI JOIN one_sided_rows USING (export_date, house_id)
LEFT JOIN changed USING (export_date, house_id)
GROUP BY export_date, house_id
