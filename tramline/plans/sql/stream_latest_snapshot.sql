-- with realtime tables
SELECT o.snapshot_id, o.received_at, o.header_time,
  CAST((SELECT count(*) FROM rt_trips t WHERE t.snapshot_id = o.snapshot_id) AS INTEGER) AS trip_updates
FROM rt_ok o ORDER BY o.snapshot_id DESC LIMIT 1
