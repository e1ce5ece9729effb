SELECT * FROM mapped
