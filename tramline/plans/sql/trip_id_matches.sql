-- with realtime tables
SELECT realtime_trip_id, feed_path, trip_id FROM (
  SELECT r.realtime_trip_id, c.feed_path, c.trip_id,
    row_number() OVER (PARTITION BY r.realtime_trip_id ORDER BY c.feed_path, c.row_num) AS rn
  FROM (SELECT DISTINCT trip_id AS realtime_trip_id, string_split(trip_id, '.') AS p FROM rt_flat
        WHERE trip_id IS NOT NULL AND len(string_split(trip_id, '.')) = 5) r
  JOIN (SELECT feed_path, row_num, trip_id, string_split(trip_id, '.') AS p FROM gtfs_trips
        WHERE trip_id IS NOT NULL AND len(string_split(trip_id, '.')) = 5
        QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1) c
    ON c.p[1] = r.p[1] AND c.p[2] = r.p[2] AND c.p[5] = r.p[5]
   AND (CASE WHEN len(string_split(c.p[3], '-')) >= 3 THEN array_to_string(list_transform(
          list_zip(string_split(c.p[3], '-'), range(1, len(string_split(c.p[3], '-')) + 1)),
          lambda x: CASE WHEN x[2] = 3 THEN CASE x[1] WHEN 'd12' THEN 'b12' WHEN 'ga2' THEN 'gad' ELSE x[1] END
                    ELSE x[1] END), '-') ELSE c.p[3] END)
     = (CASE WHEN len(string_split(r.p[3], '-')) >= 3 THEN array_to_string(list_transform(
          list_zip(string_split(r.p[3], '-'), range(1, len(string_split(r.p[3], '-')) + 1)),
          lambda x: CASE WHEN x[2] = 3 THEN CASE x[1] WHEN 'd12' THEN 'b12' WHEN 'ga2' THEN 'gad' ELSE x[1] END
                    ELSE x[1] END), '-') ELSE r.p[3] END)
) WHERE rn = 1
