WITH s AS (
  SELECT coalesce(site_id, 0) AS site_id, site_description_lower AS site_desc, region AS s_region, lat, lon
  FROM scats_sites
), j AS (
  SELECT v.end_time, v.site, v.sum_volume, v.avg_volume, s.site_desc, s.s_region, s.lat, s.lon
  FROM scats_volumes v LEFT JOIN s ON s.site_id = v.site
), clean AS (
  SELECT * FROM j
  WHERE NOT coalesce(lat = 0 AND lon = 0, false)
    AND end_time IS NOT NULL AND site IS NOT NULL AND sum_volume IS NOT NULL AND avg_volume IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND site_desc IS NOT NULL AND s_region IS NOT NULL
), g AS (
  SELECT site, end_time, sum(sum_volume) AS sum_vol, sum(avg_volume) AS avg_vol,
    min({'d': site_desc, 'r': s_region, 'la': lat, 'lo': lon}) AS a
  FROM clean GROUP BY site, end_time
)
SELECT site, end_time, CAST(sum_vol AS BIGINT) AS sum_vol, CAST(avg_vol AS BIGINT) AS avg_vol, a.la AS lat,
  a.lo AS lon, a.d AS site_desc, a.r AS region,
  CAST(isodow(strptime(end_time, '%Y-%m-%d %H:%M:%S.%g')) - 1 AS INTEGER) AS dow,
  CAST(hour(strptime(end_time, '%Y-%m-%d %H:%M:%S.%g')) AS INTEGER) AS hour,
  CAST(month(strptime(end_time, '%Y-%m-%d %H:%M:%S.%g')) AS INTEGER) AS month,
  CAST(day(strptime(end_time, '%Y-%m-%d %H:%M:%S.%g')) AS INTEGER) AS day
FROM g
