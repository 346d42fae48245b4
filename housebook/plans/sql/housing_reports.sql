SELECT 'year' AS report, 'mean' AS label, NULL::VARCHAR AS full_address, avg(year) AS figure
FROM clean
UNION ALL
SELECT 'year', 'median', NULL, list(year ORDER BY year)[(count(*) + 1) // 2] FROM clean
UNION ALL
(SELECT 'top_region', region, NULL, count(*) FROM clean
 GROUP BY region ORDER BY count(*) DESC, region LIMIT 10)
UNION ALL
(SELECT 'top_locality', locality_name, NULL, count(*) FROM clean
 GROUP BY locality_name ORDER BY count(*) DESC, locality_name NULLS LAST LIMIT 10)
UNION ALL
SELECT 'min_area', region, full_address, square FROM clean
QUALIFY square = min(square) OVER (PARTITION BY region)
UNION ALL
SELECT 'max_area', region, full_address, square FROM clean
QUALIFY square = max(square) OVER (PARTITION BY region)
UNION ALL
SELECT 'decade', (year // 10 * 10)::VARCHAR AS decade, NULL, count(*) FROM clean GROUP BY decade
