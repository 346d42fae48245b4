WITH latest AS (
    SELECT * FROM parsed_changes
    WHERE change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL AND house_id > 0
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM published ANTI JOIN latest USING (house_id)
UNION ALL
SELECT DISTINCT * EXCLUDE (change_id, changed_at, logged_at, change_kind)
FROM published_changes SEMI JOIN latest USING (change_id)
WHERE change_kind = 'upsert'
