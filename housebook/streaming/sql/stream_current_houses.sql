WITH latest AS (
    SELECT * FROM parsed_changes
    WHERE change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL AND house_id > 0
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT house_id AS house_key, change_id, changed_at, unnest(raw)
FROM latest WHERE change_kind = 'upsert'
