-- with typed tables
-- with realtime tables
-- with history tables
SELECT 'history_mean' AS prediction, count(*) AS n, avg(abs(arrival - arrival_mean)) AS mae,
  avg((arrival - arrival_mean) ^ 2) AS mse,
  CASE WHEN var_pop(arrival) > 0 THEN 1 - sum((arrival - arrival_mean) ^ 2) / (var_pop(arrival) * count(*)) END AS r2
FROM training WHERE arrival_mean IS NOT NULL
UNION ALL
SELECT 'zero', count(*), avg(abs(arrival)), avg(arrival ^ 2),
  CASE WHEN var_pop(arrival) > 0 THEN 1 - sum(arrival ^ 2) / (var_pop(arrival) * count(*)) END
FROM training
