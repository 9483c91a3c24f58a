-- with typed tables
SELECT c.feed_path, c.stop_id, p.stop_id AS station_id, p.stop_name AS station_name
FROM typed_stops c JOIN typed_stops p ON p.feed_path = c.feed_path AND p.stop_id = c.parent_station
WHERE c.location_type = 0 AND p.location_type = 1
