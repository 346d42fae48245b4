WITH quartiles AS (
    SELECT region, list(square ORDER BY square)[(count(*) + 3) // 4] AS q1,
        list(square ORDER BY square)[(3 * count(*) + 3) // 4] AS q3
    FROM measured GROUP BY region HAVING count(*) >= 20
)
SELECT region, house_id, full_address, square, q1, q3, CASE
    WHEN square > q3 * pow(q3 / q1, 2) THEN 'high'
    WHEN square < q1 / pow(q3 / q1, 2) THEN 'low' END AS side
FROM measured JOIN quartiles USING (region)
WHERE side IS NOT NULL
