SELECT raw.square AS raw_square, square, count(*) AS row_count FROM parsed GROUP BY ALL
