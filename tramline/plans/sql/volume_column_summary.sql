SELECT 'site' AS column_name, count(site) AS count, count(*) - count(site) AS missing, avg(site) AS mean,
  stddev_samp(site) AS stddev, CAST(min(site) AS DOUBLE) AS min, CAST(max(site) AS DOUBLE) AS max FROM scats_volumes
UNION ALL SELECT 'detector', count(detector), count(*) - count(detector), avg(detector), stddev_samp(detector),
  min(detector), max(detector) FROM scats_volumes
UNION ALL SELECT 'sum_volume', count(sum_volume), count(*) - count(sum_volume), avg(sum_volume),
  stddev_samp(sum_volume), min(sum_volume), max(sum_volume) FROM scats_volumes
UNION ALL SELECT 'avg_volume', count(avg_volume), count(*) - count(avg_volume), avg(avg_volume),
  stddev_samp(avg_volume), min(avg_volume), max(avg_volume) FROM scats_volumes
UNION ALL SELECT 'weighted_avg', count(weighted_avg), count(*) - count(weighted_avg), avg(weighted_avg),
  stddev_samp(weighted_avg), min(weighted_avg), max(weighted_avg) FROM scats_volumes
UNION ALL SELECT 'weighted_var', count(weighted_var), count(*) - count(weighted_var), avg(weighted_var),
  stddev_samp(weighted_var), min(weighted_var), max(weighted_var) FROM scats_volumes
UNION ALL SELECT 'weighted_std_dev', count(weighted_std_dev), count(*) - count(weighted_std_dev),
  avg(weighted_std_dev), stddev_samp(weighted_std_dev), min(weighted_std_dev), max(weighted_std_dev) FROM scats_volumes
