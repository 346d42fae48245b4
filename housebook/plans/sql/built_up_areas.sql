WITH RECURSIVE dense AS (
    SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
        count(*) AS building_count
    FROM located GROUP BY cell_lat, cell_lon HAVING count(*) >= 3
),
reached(cell_lat, cell_lon, building_count, lat, lon, buildings) AS (
    SELECT *, * FROM dense
    UNION
    SELECT reached.cell_lat, reached.cell_lon, reached.building_count, dense.*
    FROM reached JOIN dense
        ON dense.cell_lat BETWEEN lat - 1 AND lat + 1 AND dense.cell_lon BETWEEN lon - 1 AND lon + 1
)
SELECT cell_lat, cell_lon, building_count, min([lat, lon])[1] AS area_lat,
    min([lat, lon])[2] AS area_lon, count(*) AS area_cells, sum(buildings)::BIGINT AS area_buildings
FROM reached GROUP BY cell_lat, cell_lon, building_count
