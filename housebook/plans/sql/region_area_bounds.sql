SELECT region, count(*) AS building_count, count(square) AS measured_count,
    min(square) AS min_square, max(square) AS max_square
FROM clean GROUP BY region
