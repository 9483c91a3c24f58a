SELECT feed_path, 'agency' AS file, 'agency_id' AS column_name,
  coalesce(bool_or(trim(agency_id) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_agency QUALIFY row_number() OVER (PARTITION BY feed_path, agency_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'agency' AS file, 'agency_url' AS column_name,
  coalesce(bool_or(trim(agency_url) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_agency QUALIFY row_number() OVER (PARTITION BY feed_path, agency_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'agency' AS file, 'agency_lang' AS column_name,
  coalesce(bool_or(trim(agency_lang) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_agency QUALIFY row_number() OVER (PARTITION BY feed_path, agency_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'agency' AS file, 'agency_phone' AS column_name,
  coalesce(bool_or(trim(agency_phone) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_agency QUALIFY row_number() OVER (PARTITION BY feed_path, agency_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'agency' AS file, 'agency_fare_url' AS column_name,
  coalesce(bool_or(trim(agency_fare_url) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_agency QUALIFY row_number() OVER (PARTITION BY feed_path, agency_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stops' AS file, 'stop_code' AS column_name,
  coalesce(bool_or(trim(stop_code) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stops QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stops' AS file, 'stop_desc' AS column_name,
  coalesce(bool_or(trim(stop_desc) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stops QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stops' AS file, 'zone_id' AS column_name,
  coalesce(bool_or(trim(zone_id) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stops QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stops' AS file, 'stop_url' AS column_name,
  coalesce(bool_or(trim(stop_url) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stops QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stops' AS file, 'location_type' AS column_name,
  coalesce(bool_or(trim(location_type) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stops QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stops' AS file, 'parent_station' AS column_name,
  coalesce(bool_or(trim(parent_station) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stops QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stops' AS file, 'stop_timezone' AS column_name,
  coalesce(bool_or(trim(stop_timezone) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stops QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stops' AS file, 'wheelchair_boarding' AS column_name,
  coalesce(bool_or(trim(wheelchair_boarding) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stops QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'routes' AS file, 'agency_id' AS column_name,
  coalesce(bool_or(trim(agency_id) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_routes QUALIFY row_number() OVER (PARTITION BY feed_path, route_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'routes' AS file, 'route_desc' AS column_name,
  coalesce(bool_or(trim(route_desc) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_routes QUALIFY row_number() OVER (PARTITION BY feed_path, route_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'routes' AS file, 'route_url' AS column_name,
  coalesce(bool_or(trim(route_url) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_routes QUALIFY row_number() OVER (PARTITION BY feed_path, route_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'routes' AS file, 'route_color' AS column_name,
  coalesce(bool_or(trim(route_color) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_routes QUALIFY row_number() OVER (PARTITION BY feed_path, route_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'routes' AS file, 'route_text_color' AS column_name,
  coalesce(bool_or(trim(route_text_color) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_routes QUALIFY row_number() OVER (PARTITION BY feed_path, route_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'shapes' AS file, 'shape_dist_traveled' AS column_name,
  coalesce(bool_or(trim(shape_dist_traveled) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_shapes QUALIFY row_number() OVER (PARTITION BY feed_path, shape_id, shape_pt_sequence ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'trips' AS file, 'service_id' AS column_name,
  coalesce(bool_or(trim(service_id) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_trips QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'trips' AS file, 'trip_headsign' AS column_name,
  coalesce(bool_or(trim(trip_headsign) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_trips QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'trips' AS file, 'trip_short_name' AS column_name,
  coalesce(bool_or(trim(trip_short_name) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_trips QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'trips' AS file, 'direction_id' AS column_name,
  coalesce(bool_or(trim(direction_id) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_trips QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'trips' AS file, 'block_id' AS column_name,
  coalesce(bool_or(trim(block_id) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_trips QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'trips' AS file, 'shape_id' AS column_name,
  coalesce(bool_or(trim(shape_id) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_trips QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'trips' AS file, 'wheelchair_accessible' AS column_name,
  coalesce(bool_or(trim(wheelchair_accessible) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_trips QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'trips' AS file, 'bikes_allowed' AS column_name,
  coalesce(bool_or(trim(bikes_allowed) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_trips QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stop_times' AS file, 'stop_headsign' AS column_name,
  coalesce(bool_or(trim(stop_headsign) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stop_times QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id, stop_sequence ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stop_times' AS file, 'pickup_type' AS column_name,
  coalesce(bool_or(trim(pickup_type) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stop_times QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id, stop_sequence ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stop_times' AS file, 'drop_off_type' AS column_name,
  coalesce(bool_or(trim(drop_off_type) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stop_times QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id, stop_sequence ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'stop_times' AS file, 'shape_dist_traveled' AS column_name,
  coalesce(bool_or(trim(shape_dist_traveled) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_stop_times QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id, stop_sequence ORDER BY row_num) = 1)
GROUP BY feed_path
UNION ALL
SELECT feed_path, 'transfers' AS file, 'min_transfer_time' AS column_name,
  coalesce(bool_or(trim(min_transfer_time) <> ''), false) AS exported
FROM (SELECT * FROM gtfs_transfers QUALIFY row_number() OVER (PARTITION BY feed_path, from_stop_id, to_stop_id ORDER BY row_num) = 1)
GROUP BY feed_path
