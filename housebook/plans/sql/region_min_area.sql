SELECT region, full_address, square AS min_square
FROM clean QUALIFY square = min(square) OVER (PARTITION BY region)
ORDER BY min_square
