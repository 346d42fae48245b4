WITH calendar AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date
    FROM (SELECT DISTINCT export_date FROM house_exports)
),
versions AS (
    SELECT calendar.export_date, year // 10 * 10 AS decade,
        count(*) FILTER (listed.export_date = calendar.export_date) AS now,
        count(*) FILTER (listed.export_date = previous_date) AS before
    FROM calendar JOIN clean_exports listed
        ON listed.export_date IN (calendar.export_date, previous_date)
    GROUP BY calendar.export_date, decade, raw
)
SELECT export_date, decade, sum(now)::BIGINT AS building_count,
    sum(greatest(now - before, 0))::BIGINT AS rows_in,
    sum(greatest(before - now, 0))::BIGINT AS rows_out
FROM versions GROUP BY export_date, decade
