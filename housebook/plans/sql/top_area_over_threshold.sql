SELECT house_id, square, description FROM published WHERE square > 60
ORDER BY square, house_id, description LIMIT 25
