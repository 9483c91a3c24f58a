SELECT * FROM (
  SELECT 'agency' AS file, feed_path, row_num, agency_id AS first_value FROM gtfs_agency
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'stops', feed_path, row_num, stop_id FROM gtfs_stops
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'routes', feed_path, row_num, route_id FROM gtfs_routes
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'calendar', feed_path, row_num, service_id FROM gtfs_calendar
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'calendar_dates', feed_path, row_num, service_id FROM gtfs_calendar_dates
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'shapes', feed_path, row_num, shape_id FROM gtfs_shapes
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'trips', feed_path, row_num, route_id FROM gtfs_trips
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'stop_times', feed_path, row_num, trip_id FROM gtfs_stop_times
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'transfers', feed_path, row_num, from_stop_id FROM gtfs_transfers
    ORDER BY feed_path DESC, row_num DESC LIMIT 1)
