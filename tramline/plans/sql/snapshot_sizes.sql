-- with realtime tables
SELECT o.snapshot_id, CAST(coalesce(json_array_length(o.data, '$.entity'), 0) AS INTEGER) AS entities,
  CAST((SELECT count(*) FROM rt_trips t WHERE t.snapshot_id = o.snapshot_id) AS INTEGER) AS trip_updates,
  CAST(coalesce((SELECT sum(coalesce(json_array_length(t.ups), 0)) FROM rt_trips t
                 WHERE t.snapshot_id = o.snapshot_id), 0) AS INTEGER) AS stop_updates,
  CAST(coalesce(json_array_length(o.data, '$.entity'), 0) + coalesce((SELECT sum(coalesce(json_array_length(t.ups), 0))
       FROM rt_trips t WHERE t.snapshot_id = o.snapshot_id), 0) AS INTEGER) AS size
FROM rt_ok o
