SELECT * FROM published
