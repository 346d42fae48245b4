SELECT * FROM file_houses
