SELECT region, house_id, full_address, square,
    rank() OVER (PARTITION BY region ORDER BY square DESC) AS region_rank,
    rank() OVER (ORDER BY square DESC) AS overall_rank,
    cume_dist() OVER (PARTITION BY region ORDER BY square) AS region_percentile
FROM measured
