SELECT region,
    row_number() OVER (PARTITION BY region ORDER BY square DESC, house_id, full_address)::INT
        AS place,
    house_id, square, full_address
FROM published WHERE square > 60 QUALIFY place <= 25
