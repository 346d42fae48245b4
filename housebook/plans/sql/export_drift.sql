WITH calendar AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date
    FROM (SELECT DISTINCT export_date FROM house_exports)
),
counts AS (
    SELECT calendar.export_date, region,
        count(*) FILTER (listed.export_date = calendar.export_date) AS row_count,
        count(*) FILTER (listed.export_date = previous_date) AS previous_count,
        count(*) FILTER (listed.export_date = calendar.export_date AND valid_year IS NULL) AS bad,
        count(*) FILTER (listed.export_date = previous_date AND valid_year IS NULL) AS previous_bad
    FROM calendar JOIN parsed_exports listed
        ON listed.export_date IN (calendar.export_date, previous_date)
    WHERE previous_date IS NOT NULL AND region IS NOT NULL
    GROUP BY calendar.export_date, region
)
SELECT export_date, region, row_count, previous_count,
    bad / nullif(row_count, 0) AS bad_year_share,
    previous_bad / nullif(previous_count, 0) AS previous_bad_share,
    previous_count >= 10 AND 5 * row_count < 4 * previous_count AS volume_alert,
    least(row_count, previous_count) >= 10
        AND 4 * (bad * previous_count - previous_bad * row_count) > row_count * previous_count
        AS year_alert
FROM counts
