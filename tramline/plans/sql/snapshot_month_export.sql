SELECT CAST(i AS VARCHAR) || '.json' AS member_name, snapshot_id, data AS document FROM (
  SELECT snapshot_id, data, row_number() OVER (ORDER BY snapshot_id) - 1 AS i
  FROM rt_snapshots
  WHERE CAST(timezone('Europe/Dublin', CAST(received_at AS TIMESTAMPTZ)) AS TIMESTAMP) >= TIMESTAMP '2024-03-01 00:00:00'
    AND CAST(timezone('Europe/Dublin', CAST(received_at AS TIMESTAMPTZ)) AS TIMESTAMP) < TIMESTAMP '2024-04-01 00:00:00'
) WHERE i % 10 = 0
