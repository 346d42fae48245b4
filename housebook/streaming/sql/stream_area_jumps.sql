SELECT *, lag(change_id) OVER edits AS previous_change_id, lag(square) OVER edits AS previous_square
FROM (
    SELECT DISTINCT change_id, house_id, changed_at, square FROM parsed_changes
    WHERE change_kind = 'upsert' AND changed_at IS NOT NULL AND house_id > 0
        AND isfinite(square) AND square > 0
)
WINDOW edits AS (PARTITION BY house_id ORDER BY changed_at, change_id)
QUALIFY square >= 2 * previous_square OR 2 * square <= previous_square
