-- with typed tables
SELECT feed_path, stop_id, stop_name, zone_id, location_type FROM typed_stops
WHERE contains(lower(stop_name), 'oak')
