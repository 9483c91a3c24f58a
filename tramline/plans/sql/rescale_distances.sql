-- with typed tables
-- with realtime tables
-- with history tables
SELECT t.route_id, t.stop_id, t.stop_sequence, t.timestamp,
  CASE WHEN x.hi_t = x.lo_t THEN 0.5 ELSE (t.shape_dist_traveled - x.lo_t) / (x.hi_t - x.lo_t) END
    AS shape_dist_traveled_scaled,
  CASE WHEN x.hi_b = x.lo_b THEN 0.5 ELSE (t.shape_dist_between - x.lo_b) / (x.hi_b - x.lo_b) END
    AS shape_dist_between_scaled
FROM training t, (SELECT min(shape_dist_traveled) AS lo_t, max(shape_dist_traveled) AS hi_t,
                         min(shape_dist_between) AS lo_b, max(shape_dist_between) AS hi_b FROM training) x
