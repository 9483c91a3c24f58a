-- with realtime tables
SELECT snapshot_id, received_at, header_time FROM rt_ok
