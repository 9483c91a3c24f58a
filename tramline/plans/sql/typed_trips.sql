-- with typed tables
SELECT feed_path, trip_id, route_id, service_id, trip_headsign, direction_id, block_id, shape_id FROM typed_trips
