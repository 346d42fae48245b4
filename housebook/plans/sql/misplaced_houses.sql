WITH centres AS (
    SELECT region, locality_name,
        list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS lat,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS lon
    FROM located GROUP BY region, locality_name HAVING count(*) >= 5
)
SELECT region, locality_name, house_id, latitude, longitude,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(latitude - lat) / 2), 2) + cos(radians(lat))
        * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS distance_km
FROM located JOIN centres USING (region, locality_name)
WHERE distance_km > 50
