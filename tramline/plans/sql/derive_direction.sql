-- with realtime tables
SELECT DISTINCT trip_id, CASE WHEN string_split(trip_id, '.')[5] = 'I' THEN 1 ELSE 0 END AS direction
FROM rt_flat WHERE trip_id IS NOT NULL AND len(string_split(trip_id, '.')) = 5
