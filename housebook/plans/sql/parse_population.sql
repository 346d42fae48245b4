SELECT raw.population AS raw_population, population, count(*) AS row_count FROM parsed GROUP BY ALL
