SELECT * FROM airports
