SELECT CASE grouping(region) WHEN 0 THEN 'region' ELSE 'total' END AS grain, region,
    count(*) AS building_count, list(year ORDER BY year)[(count(*) + 1) // 2] AS median_year
FROM clean GROUP BY ROLLUP (region) HAVING count(*) > 0
