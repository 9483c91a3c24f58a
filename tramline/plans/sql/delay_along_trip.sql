-- with realtime tables
SELECT trip_id, start_time, stop_sequence, CAST(sum(arrival) AS BIGINT) AS arrival_sum,
  avg(departure) AS departure_mean, count(*) AS reports
FROM rt_updates GROUP BY trip_id, start_time, stop_sequence
