WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, house_id, latitude, longitude FROM located
),
pairs AS (
    SELECT a.n, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
    FROM numbered a JOIN numbered b
        ON b.latitude BETWEEN a.latitude - 0.0005 AND a.latitude + 0.0005
    WHERE a.n <> b.n AND metres <= 50
)
SELECT house_id, latitude, longitude, count(metres) AS neighbour_count, min(metres) AS nearest_m
FROM numbered LEFT JOIN pairs USING (n)
GROUP BY n, house_id, latitude, longitude
