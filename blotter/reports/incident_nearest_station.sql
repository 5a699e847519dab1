SELECT * FROM nearest_per_number
