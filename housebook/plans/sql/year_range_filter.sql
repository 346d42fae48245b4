SELECT * FROM projected WHERE maintenance_year BETWEEN 1970 AND 2025
