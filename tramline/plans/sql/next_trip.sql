-- with typed tables
SELECT feed_path, route_id, direction_id, trip_id, service_id, trip_headsign, shape_id,
  lpad(CAST((d % 86400) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((d % 3600) // 60 AS VARCHAR), 2, '0')
    || ':' || lpad(CAST(d % 60 AS VARCHAR), 2, '0') AS first_departure
FROM (
  SELECT t.feed_path, t.route_id, t.direction_id, t.trip_id, t.service_id, t.trip_headsign, t.shape_id,
    st.departure_secs AS d
  FROM typed_trips t
  JOIN typed_stop_times st ON st.feed_path = t.feed_path AND st.trip_id = t.trip_id AND st.stop_sequence = 1
  WHERE t.direction_id = '0' AND st.departure_secs IS NOT NULL AND st.departure_secs % 86400 >= 8 * 3600
    AND EXISTS (SELECT 1 FROM service_days a WHERE a.service_date = DATE '2024-03-13'
                AND a.feed_path = t.feed_path AND a.service_id = t.service_id)
  QUALIFY row_number() OVER (PARTITION BY t.feed_path, t.route_id ORDER BY st.departure_secs, t.trip_id) = 1
)
