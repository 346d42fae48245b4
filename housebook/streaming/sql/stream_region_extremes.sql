SELECT region, count(*) AS measured_count,
    min(square) AS min_square,
    first(full_address ORDER BY square, full_address) AS min_square_address,
    max(square) AS max_square,
    first(full_address ORDER BY square DESC, full_address) AS max_square_address
FROM clean WHERE square IS NOT NULL GROUP BY region
