-- with typed tables
SELECT * FROM typed_stops
