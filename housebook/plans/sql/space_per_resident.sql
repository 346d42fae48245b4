SELECT region, locality_name, count(*) AS building_count, sum(square) AS total_square,
    sum(population)::BIGINT AS total_population,
    total_square / total_population AS square_per_resident,
    square_per_resident
        / (sum(total_square) OVER same_region / sum(total_population) OVER same_region)
        AS ratio_to_region
FROM measured WHERE population > 0
GROUP BY region, locality_name WINDOW same_region AS (PARTITION BY region)
