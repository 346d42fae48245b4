SELECT region, count(*) AS building_count, count(*) - count(valid_year) AS defaulted_count,
    avg(year) AS avg_year, avg(valid_year) AS avg_valid_year,
    list(valid_year ORDER BY valid_year NULLS LAST)[(count(valid_year) + 1) // 2]
        AS median_valid_year,
    min(valid_year) AS oldest_year, max(valid_year) AS newest_year
FROM clean GROUP BY region
