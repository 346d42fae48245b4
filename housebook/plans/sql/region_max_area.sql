SELECT region, full_address, square AS max_square
FROM clean QUALIFY square = max(square) OVER (PARTITION BY region)
ORDER BY max_square
