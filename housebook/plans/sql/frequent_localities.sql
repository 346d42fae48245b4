SELECT locality_name, count(*) AS estimated_count, (SELECT count(*) FROM clean) AS total_rows
FROM clean WHERE locality_name IS NOT NULL
GROUP BY locality_name HAVING count(*) * 200 >= (SELECT count(*) FROM clean)
