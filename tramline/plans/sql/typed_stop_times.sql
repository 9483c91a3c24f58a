-- with typed tables
SELECT * FROM typed_stop_times
