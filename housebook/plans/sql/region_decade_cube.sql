SELECT ['region_decade', 'region', 'decade', 'total'][grouping(region, decade) + 1] AS grain,
    region, decade, count(*) AS building_count,
    coalesce(sum(square) FILTER (isfinite(square) AND square > 0), 0) AS total_square,
    coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS total_population
FROM (SELECT *, year // 10 * 10 AS decade FROM clean)
GROUP BY CUBE (region, decade) HAVING count(*) > 0
