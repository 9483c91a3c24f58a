WITH s AS (
  SELECT coalesce(site_id, 0) AS site_id, site_description_lower AS site_desc, region AS s_region, lat, lon FROM scats_sites
), clean AS (
  SELECT v.end_time, v.site, v.sum_volume, v.avg_volume, s.site_desc, s.s_region, s.lat, s.lon
  FROM scats_volumes v LEFT JOIN s ON s.site_id = v.site
  WHERE NOT coalesce(s.lat = 0 AND s.lon = 0, false) AND v.end_time IS NOT NULL AND v.site IS NOT NULL
    AND v.sum_volume IS NOT NULL AND v.avg_volume IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
    AND s.site_desc IS NOT NULL AND s.s_region IS NOT NULL
), hours AS (
  SELECT site, end_time, min({'d': site_desc, 'r': s_region, 'la': lat, 'lo': lon}) AS a FROM clean GROUP BY site, end_time
), pts AS (
  SELECT site, a.la AS lat, a.lo AS lon FROM hours
), m AS (
  SELECT avg(lat) AS ml, avg(lon) AS mn, var_pop(lat) AS a, covar_pop(lat, lon) AS b, var_pop(lon) AS c FROM pts
), e AS (
  SELECT *, (a + c) / 2 + sqrt(((a - c) / 2) ^ 2 + b ^ 2) AS l1 FROM m
), v AS (
  -- First axis: eigenvector of the larger eigenvalue; second: perpendicular.
  SELECT *, CASE WHEN b <> 0 THEN (l1 - c) / sqrt((l1 - c) ^ 2 + b ^ 2) WHEN a >= c THEN 1.0 ELSE 0.0 END AS v1a,
    CASE WHEN b <> 0 THEN b / sqrt((l1 - c) ^ 2 + b ^ 2) WHEN a >= c THEN 0.0 ELSE 1.0 END AS v1b
  FROM e
), signed AS (
  SELECT ml, mn,
    CASE WHEN (CASE WHEN abs(v1b) > abs(v1a) THEN v1b ELSE v1a END) > 0 THEN v1a ELSE -v1a END AS p1a,
    CASE WHEN (CASE WHEN abs(v1b) > abs(v1a) THEN v1b ELSE v1a END) > 0 THEN v1b ELSE -v1b END AS p1b,
    CASE WHEN (CASE WHEN abs(v1a) > abs(v1b) THEN v1a ELSE -v1b END) > 0 THEN -v1b ELSE v1b END AS p2a,
    CASE WHEN (CASE WHEN abs(v1a) > abs(v1b) THEN v1a ELSE -v1b END) > 0 THEN v1a ELSE -v1a END AS p2b
  FROM v
)
SELECT DISTINCT p.site, p.lat, p.lon, (p.lat - s.ml) * s.p1a + (p.lon - s.mn) * s.p1b AS pc1,
  (p.lat - s.ml) * s.p2a + (p.lon - s.mn) * s.p2b AS pc2
FROM pts p, signed s
