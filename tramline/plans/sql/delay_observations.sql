-- with typed tables
-- with realtime tables
-- with history tables
SELECT trip_id, route_id, stop_id, stop_sequence, direction, start_date, start_time, arrival, departure, timestamp,
  arrival_time, departure_time, shape_dist_traveled, shape_dist_between, lat, lon, direction_angle
FROM observations
