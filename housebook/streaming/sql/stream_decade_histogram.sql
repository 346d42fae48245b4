WITH latest AS (
    SELECT * FROM parsed_changes
    WHERE change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL AND house_id > 0
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT year // 10 * 10 AS decade, count(*) AS building_count FROM (
    SELECT year FROM clean ANTI JOIN latest USING (house_id)
    UNION ALL
    SELECT year FROM latest WHERE change_kind = 'upsert' AND complete
)
GROUP BY decade
