WITH s AS (
  SELECT coalesce(site_id, 0) AS site_id, site_description_lower AS site_desc, region AS s_region, lat, lon FROM scats_sites
), clean AS (
  SELECT v.end_time, v.site FROM scats_volumes v LEFT JOIN s ON s.site_id = v.site
  WHERE NOT coalesce(s.lat = 0 AND s.lon = 0, false) AND v.end_time IS NOT NULL AND v.site IS NOT NULL
    AND v.sum_volume IS NOT NULL AND v.avg_volume IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
    AND s.site_desc IS NOT NULL AND s.s_region IS NOT NULL
), g AS (
  SELECT DISTINCT site, end_time, strptime(end_time, '%Y-%m-%d %H:%M:%S.%g') AS t FROM clean
)
SELECT site, end_time, cos(2 * pi() * hour(t) / 24) AS hour_x, sin(2 * pi() * hour(t) / 24) AS hour_y,
  cos(2 * pi() * (isodow(t) - 1) / 7) AS dow_x, sin(2 * pi() * (isodow(t) - 1) / 7) AS dow_y
FROM g
