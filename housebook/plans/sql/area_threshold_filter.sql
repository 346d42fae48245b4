SELECT house_id, square, description FROM published WHERE square > 60
