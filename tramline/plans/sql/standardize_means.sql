-- with typed tables
-- with realtime tables
-- with history tables
SELECT t.route_id, t.stop_id, t.stop_sequence, t.timestamp, t.arrival_mean,
  CASE WHEN s.s <> 0 THEN (t.arrival_mean - s.m) / s.s END AS arrival_mean_z
FROM training t, (SELECT avg(arrival_mean) AS m, stddev_pop(arrival_mean) AS s FROM training) s
