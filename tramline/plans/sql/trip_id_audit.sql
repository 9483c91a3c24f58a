SELECT len(p) AS parts, CASE WHEN len(p) = 5 THEN p[5] END AS variant,
  CASE WHEN len(p) >= 3 THEN string_split(p[3], '-')[3] END AS route_code, count(*) AS rows
FROM (SELECT string_split(trip_id, '.') AS p FROM gtfs_trips WHERE trip_id IS NOT NULL)
GROUP BY ALL
