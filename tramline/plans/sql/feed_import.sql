-- with typed tables
SELECT r.feed_path, 'agency' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, agency_id FROM gtfs_agency) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, agency_id FROM gtfs_agency) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, agency_id FROM gtfs_agency) d WHERE d.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, agency_id FROM gtfs_agency) d WHERE d.feed_path = r.feed_path) AS rows_kept
FROM gtfs_agency r GROUP BY r.feed_path
UNION ALL
SELECT r.feed_path, 'stops' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, stop_id FROM gtfs_stops) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, stop_id FROM gtfs_stops) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM stops_ok k WHERE k.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM stops_ok k WHERE k.feed_path = r.feed_path) AS rows_kept
FROM gtfs_stops r GROUP BY r.feed_path
UNION ALL
SELECT r.feed_path, 'routes' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, route_id FROM gtfs_routes) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, route_id FROM gtfs_routes) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, route_id FROM gtfs_routes) d WHERE d.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, route_id FROM gtfs_routes) d WHERE d.feed_path = r.feed_path) AS rows_kept
FROM gtfs_routes r GROUP BY r.feed_path
UNION ALL
SELECT r.feed_path, 'calendar' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, service_id FROM gtfs_calendar) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, service_id FROM gtfs_calendar) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM cal_kept k WHERE k.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM cal_kept k WHERE k.feed_path = r.feed_path) AS rows_kept
FROM gtfs_calendar r GROUP BY r.feed_path
UNION ALL
SELECT r.feed_path, 'calendar_dates' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, service_id, date FROM gtfs_calendar_dates) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, service_id, date FROM gtfs_calendar_dates) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, service_id, date FROM gtfs_calendar_dates) d WHERE d.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, service_id, date FROM gtfs_calendar_dates) d WHERE d.feed_path = r.feed_path) AS rows_kept
FROM gtfs_calendar_dates r GROUP BY r.feed_path
UNION ALL
SELECT r.feed_path, 'shapes' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, shape_id, shape_pt_sequence FROM gtfs_shapes) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, shape_id, shape_pt_sequence FROM gtfs_shapes) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, shape_id, shape_pt_sequence FROM gtfs_shapes) d WHERE d.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, shape_id, shape_pt_sequence FROM gtfs_shapes) d WHERE d.feed_path = r.feed_path) AS rows_kept
FROM gtfs_shapes r GROUP BY r.feed_path
UNION ALL
SELECT r.feed_path, 'trips' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, trip_id FROM gtfs_trips) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, trip_id FROM gtfs_trips) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM typed_trips k WHERE k.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM typed_trips k WHERE k.feed_path = r.feed_path) AS rows_kept
FROM gtfs_trips r GROUP BY r.feed_path
UNION ALL
SELECT r.feed_path, 'stop_times' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, trip_id, stop_sequence FROM gtfs_stop_times) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, trip_id, stop_sequence FROM gtfs_stop_times) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM typed_stop_times k WHERE k.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM typed_stop_times k WHERE k.feed_path = r.feed_path) AS rows_kept
FROM gtfs_stop_times r GROUP BY r.feed_path
UNION ALL
SELECT r.feed_path, 'transfers' AS file, count(*) AS rows_read,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed_path, from_stop_id, to_stop_id FROM gtfs_transfers) d WHERE d.feed_path = r.feed_path) AS rows_duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT feed_path, from_stop_id, to_stop_id FROM gtfs_transfers) d WHERE d.feed_path = r.feed_path) - (SELECT count(*) FROM (SELECT x.feed_path FROM (SELECT * FROM gtfs_transfers QUALIFY row_number() OVER (PARTITION BY feed_path, from_stop_id, to_stop_id ORDER BY row_num) = 1) x
     WHERE EXISTS (SELECT 1 FROM typed_stops s WHERE s.feed_path = x.feed_path AND s.stop_id = x.from_stop_id)
       AND EXISTS (SELECT 1 FROM typed_stops s WHERE s.feed_path = x.feed_path AND s.stop_id = x.to_stop_id)) k WHERE k.feed_path = r.feed_path) AS rows_rejected,
  (SELECT count(*) FROM (SELECT x.feed_path FROM (SELECT * FROM gtfs_transfers QUALIFY row_number() OVER (PARTITION BY feed_path, from_stop_id, to_stop_id ORDER BY row_num) = 1) x
     WHERE EXISTS (SELECT 1 FROM typed_stops s WHERE s.feed_path = x.feed_path AND s.stop_id = x.from_stop_id)
       AND EXISTS (SELECT 1 FROM typed_stops s WHERE s.feed_path = x.feed_path AND s.stop_id = x.to_stop_id)) k WHERE k.feed_path = r.feed_path) AS rows_kept
FROM gtfs_transfers r GROUP BY r.feed_path
