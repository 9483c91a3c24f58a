-- with typed tables
-- with realtime tables
-- with history tables
SELECT trip_id, route_id, start_date, start_time, stop_sequence, departure, arrival, stop_id, timestamp
FROM reports u
WHERE NOT EXISTS (SELECT 1 FROM profile_text p WHERE p.route_id = u.route_id AND p.stop_sequence = u.stop_sequence
                  AND p.stop_id = u.stop_id AND p.start_time = u.start_time AND p.direction = u.dir)
