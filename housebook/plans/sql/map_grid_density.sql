SELECT floor(latitude * 10)::INT AS cell_lat, floor(longitude * 10)::INT AS cell_lon,
    count(*) AS building_count,
    coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS total_population,
    avg(valid_year) AS avg_valid_year
FROM located GROUP BY cell_lat, cell_lon
