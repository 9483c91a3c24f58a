SELECT feed_path, file, column_name, count(*) AS rows_with_value FROM (
  SELECT feed_path, 'stops' AS file, e.key AS column_name, e.value AS v
  FROM (SELECT feed_path, unnest(map_entries(extra_columns)) AS e FROM gtfs_stops)
  UNION ALL
  SELECT feed_path, 'trips', e.key, e.value
  FROM (SELECT feed_path, unnest(map_entries(extra_columns)) AS e FROM gtfs_trips)
) WHERE v IS NOT NULL AND v <> ''
GROUP BY ALL
