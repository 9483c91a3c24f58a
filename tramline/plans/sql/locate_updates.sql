-- with typed tables
-- with realtime tables
SELECT u.trip_id, u.route_id, u.start_date, u.start_time, u.stop_sequence, u.departure, u.arrival, u.stop_id,
  u.timestamp, s.feed_path, s.stop_lat AS lat, s.stop_lon AS lon
FROM rt_updates u JOIN typed_stops s ON s.stop_id = u.stop_id
