SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS hour_start, count(*) AS change_count,
    count(*) FILTER (change_kind = 'delete') AS delete_count,
    count(*) FILTER (change_kind = 'upsert' AND NOT complete) AS incomplete_count,
    count(*) FILTER (change_kind = 'upsert' AND complete AND valid_year IS NULL) AS bad_year_count,
    count(*) FILTER (logged_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT ON (change_id) * FROM parsed_changes)
WHERE changed_at IS NOT NULL GROUP BY hour_start
