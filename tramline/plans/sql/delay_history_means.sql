-- with typed tables
-- with realtime tables
-- with history tables
SELECT route_id, stop_id, arr_dow, arr_hour, direction, stop_sequence, avg(arrival / 60.0) AS arrival_mean,
  count(*) AS n_obs
FROM calendared
WHERE arrival BETWEEN -1200 AND 1200 AND departure BETWEEN -1200 AND 1200
GROUP BY route_id, stop_id, arr_dow, arr_hour, direction, stop_sequence
