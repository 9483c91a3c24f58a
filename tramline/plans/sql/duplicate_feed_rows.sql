SELECT feed_path, 'agency' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(agency_id, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, agency_id) AS winner_row_num
  FROM gtfs_agency) WHERE row_num > winner_row_num
UNION ALL
SELECT feed_path, 'stops' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(stop_id, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, stop_id) AS winner_row_num
  FROM gtfs_stops) WHERE row_num > winner_row_num
UNION ALL
SELECT feed_path, 'routes' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(route_id, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, route_id) AS winner_row_num
  FROM gtfs_routes) WHERE row_num > winner_row_num
UNION ALL
SELECT feed_path, 'calendar' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(service_id, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, service_id) AS winner_row_num
  FROM gtfs_calendar) WHERE row_num > winner_row_num
UNION ALL
SELECT feed_path, 'calendar_dates' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(service_id, '') || '|' || coalesce(date, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, service_id, date) AS winner_row_num
  FROM gtfs_calendar_dates) WHERE row_num > winner_row_num
UNION ALL
SELECT feed_path, 'shapes' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(shape_id, '') || '|' || coalesce(shape_pt_sequence, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, shape_id, shape_pt_sequence) AS winner_row_num
  FROM gtfs_shapes) WHERE row_num > winner_row_num
UNION ALL
SELECT feed_path, 'trips' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(trip_id, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, trip_id) AS winner_row_num
  FROM gtfs_trips) WHERE row_num > winner_row_num
UNION ALL
SELECT feed_path, 'stop_times' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(trip_id, '') || '|' || coalesce(stop_sequence, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, trip_id, stop_sequence) AS winner_row_num
  FROM gtfs_stop_times) WHERE row_num > winner_row_num
UNION ALL
SELECT feed_path, 'transfers' AS file, row_num, key_text, winner_row_num FROM (
  SELECT feed_path, row_num, coalesce(from_stop_id, '') || '|' || coalesce(to_stop_id, '') AS key_text,
    min(row_num) OVER (PARTITION BY feed_path, from_stop_id, to_stop_id) AS winner_row_num
  FROM gtfs_transfers) WHERE row_num > winner_row_num
