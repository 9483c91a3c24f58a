SELECT feed_path, kind, ref_id, count(*) AS referencing_rows FROM (
  SELECT r.feed_path, 'agency' AS kind, r.agency_id AS ref_id FROM gtfs_routes r
  WHERE trim(r.agency_id) <> ''
    AND NOT EXISTS (SELECT 1 FROM gtfs_agency a WHERE a.feed_path = r.feed_path AND a.agency_id = r.agency_id)
  UNION ALL
  SELECT m.feed_path, 'service', m.service_id FROM (
    SELECT feed_path, service_id FROM gtfs_trips UNION ALL SELECT feed_path, service_id FROM gtfs_calendar_dates) m
  WHERE trim(m.service_id) <> ''
    AND NOT EXISTS (SELECT 1 FROM gtfs_calendar c WHERE c.feed_path = m.feed_path AND c.service_id = m.service_id)
  UNION ALL
  SELECT t.feed_path, 'shape', t.shape_id FROM gtfs_trips t
  WHERE trim(t.shape_id) <> ''
    AND NOT EXISTS (SELECT 1 FROM gtfs_shapes s WHERE s.feed_path = t.feed_path AND s.shape_id = t.shape_id)
  UNION ALL
  SELECT feed_path, 'block', block_id FROM gtfs_trips WHERE trim(block_id) <> ''
  UNION ALL
  SELECT feed_path, 'zone', zone_id FROM gtfs_stops WHERE trim(zone_id) <> ''
) GROUP BY ALL
