-- with realtime tables
SELECT trip_id, start_date, start_time, stop_sequence, min(route_id) AS route_id, min(stop_id) AS stop_id,
  min(arrival) AS arrival, min(departure) AS departure, min(timestamp) AS first_seen, count(*) AS reports
FROM rt_updates GROUP BY trip_id, start_date, start_time, stop_sequence
