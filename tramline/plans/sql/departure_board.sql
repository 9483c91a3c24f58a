-- with typed tables
SELECT st.feed_path, st.stop_id,
  lpad(CAST((st.departure_secs % 86400) // 3600 AS VARCHAR), 2, '0') || ':'
    || lpad(CAST((st.departure_secs % 3600) // 60 AS VARCHAR), 2, '0') || ':'
    || lpad(CAST(st.departure_secs % 60 AS VARCHAR), 2, '0') AS departure_time,
  t.route_id, coalesce(r.route_short_name, '') AS route_short_name, st.stop_sequence, st.trip_id,
  t.trip_headsign, t.direction_id
FROM typed_stop_times st
JOIN typed_trips t ON t.feed_path = st.feed_path AND t.trip_id = st.trip_id
JOIN routes_first r ON r.feed_path = t.feed_path AND r.route_id = t.route_id
WHERE st.departure_secs IS NOT NULL
  AND st.departure_secs % 86400 BETWEEN 8 * 3600 - 900 AND 8 * 3600 + 3600
  AND EXISTS (SELECT 1 FROM service_days a WHERE a.service_date = DATE '2024-03-13'
              AND a.feed_path = t.feed_path AND a.service_id = t.service_id)
