-- with realtime tables
SELECT measure, CAST(floor(v / 60) * 60 AS BIGINT) AS bin_start, count(*) AS rows FROM (
  SELECT 'arrival' AS measure, arrival AS v FROM rt_updates
  UNION ALL SELECT 'departure', departure FROM rt_updates
) GROUP BY ALL
