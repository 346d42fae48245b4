SELECT coalesce(house_id, 0) AS house_id, count(*) AS row_count,
    count(DISTINCT raw) AS version_count, count(DISTINCT full_address) AS address_count,
    count(DISTINCT region) AS region_count
FROM clean GROUP BY coalesce(house_id, 0) HAVING count(*) > 1
