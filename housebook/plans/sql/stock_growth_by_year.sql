WITH years AS (
    SELECT region, unnest(range(min(valid_year), 2026))::INT AS year_built
    FROM clean GROUP BY region
)
SELECT years.region, year_built, count(*) FILTER (valid_year = year_built) AS built_count,
    count(*) FILTER (valid_year > year_built - 10) AS last_decade_count, count(*) AS stock_count,
    coalesce(sum(square) FILTER (isfinite(square) AND square > 0), 0) AS stock_square
FROM years JOIN clean ON years.region = clean.region AND valid_year <= year_built
GROUP BY years.region, year_built
