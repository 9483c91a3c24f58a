SELECT snapshot_id, received_at, data FROM rt_snapshots ORDER BY snapshot_id DESC LIMIT 1
