SELECT 'agency' AS file, feed_path, count(*) AS rows FROM gtfs_agency WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
UNION ALL
SELECT 'stops' AS file, feed_path, count(*) AS rows FROM gtfs_stops WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
UNION ALL
SELECT 'routes' AS file, feed_path, count(*) AS rows FROM gtfs_routes WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
UNION ALL
SELECT 'calendar' AS file, feed_path, count(*) AS rows FROM gtfs_calendar WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
UNION ALL
SELECT 'calendar_dates' AS file, feed_path, count(*) AS rows FROM gtfs_calendar_dates WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
UNION ALL
SELECT 'shapes' AS file, feed_path, count(*) AS rows FROM gtfs_shapes WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
UNION ALL
SELECT 'trips' AS file, feed_path, count(*) AS rows FROM gtfs_trips WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
UNION ALL
SELECT 'stop_times' AS file, feed_path, count(*) AS rows FROM gtfs_stop_times WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
UNION ALL
SELECT 'transfers' AS file, feed_path, count(*) AS rows FROM gtfs_transfers WHERE NOT ends_with(feed_path, '/rail/') GROUP BY feed_path
