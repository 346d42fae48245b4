SELECT * FROM projected
