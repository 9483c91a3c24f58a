-- with typed tables
SELECT h AS board_hour, st.feed_path, st.stop_id, count(*) AS departures, count(DISTINCT st.trip_id) AS trips
FROM typed_stop_times st
JOIN typed_trips t ON t.feed_path = st.feed_path AND t.trip_id = st.trip_id
JOIN routes_first r ON r.feed_path = t.feed_path AND r.route_id = t.route_id
JOIN range(0, 24) AS hours(h)
  ON st.departure_secs % 86400 BETWEEN h * 3600 - 900 AND h * 3600 + 3600
WHERE st.departure_secs IS NOT NULL
  AND EXISTS (SELECT 1 FROM service_days a WHERE a.service_date = DATE '2024-03-13'
              AND a.feed_path = t.feed_path AND a.service_id = t.service_id)
GROUP BY ALL
