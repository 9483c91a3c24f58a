-- with typed tables
-- with realtime tables
-- with history tables
SELECT trip_id, stop_sequence, start_date, timestamp, arrival, departure, arr_dow, arr_hour, arr_minute, arr_second
FROM calendared
