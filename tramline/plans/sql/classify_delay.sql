-- with typed tables
-- with realtime tables
-- with history tables
SELECT trip_id, stop_sequence, start_date, timestamp, arrival, departure, CAST(sign(arrival) AS INTEGER) AS delay_class
FROM observations
