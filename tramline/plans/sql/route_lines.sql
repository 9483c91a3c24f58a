-- with typed tables
SELECT r.feed_path, r.route_id, CAST(coalesce(len(l.lines), 0) AS INTEGER) AS n_lines,
  coalesce(l.lines, CAST([] AS STRUCT(lon DOUBLE, lat DOUBLE)[][])) AS lines
FROM routes_first r LEFT JOIN (
  SELECT feed_path, route_id, list(line ORDER BY rn) AS lines FROM (
    SELECT feed_path, route_id, line, min(row_num) AS rn FROM (
SELECT t.feed_path, t.trip_id, t.route_id, t.row_num,
  CASE WHEN t.shape_id IS NOT NULL THEN sl.line ELSE tl.line END AS line
FROM typed_trips t
LEFT JOIN (
  SELECT feed_path, shape_id, CASE WHEN count(*) >= 2 THEN list({'lon': lon, 'lat': lat} ORDER BY seq) END AS line
  FROM (
    SELECT * FROM (
      SELECT feed_path, row_num, shape_id,
        CASE WHEN regexp_full_match(trim(shape_pt_sequence), '[+-]?[0-9]+') THEN TRY_CAST(trim(shape_pt_sequence) AS INTEGER) END AS seq,
        CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lon_t AS DOUBLE) END AS lon
      FROM (SELECT *,
              CASE WHEN starts_with(trim(shape_pt_lat), '+') THEN substr(trim(shape_pt_lat), 2) ELSE trim(shape_pt_lat) END AS lat_t,
              CASE WHEN starts_with(trim(shape_pt_lon), '+') THEN substr(trim(shape_pt_lon), 2) ELSE trim(shape_pt_lon) END AS lon_t
            FROM gtfs_shapes))
    WHERE seq IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_path, shape_id, seq ORDER BY row_num) = 1)
  GROUP BY feed_path, shape_id
) sl ON sl.feed_path = t.feed_path AND sl.shape_id = t.shape_id
LEFT JOIN (
  SELECT st.feed_path, st.trip_id,
    CASE WHEN count(*) >= 2 THEN list({'lon': s.stop_lon, 'lat': s.stop_lat} ORDER BY st.stop_sequence) END AS line
  FROM typed_stop_times st JOIN typed_stops s ON s.feed_path = st.feed_path AND s.stop_id = st.stop_id
  GROUP BY st.feed_path, st.trip_id
) tl ON tl.feed_path = t.feed_path AND tl.trip_id = t.trip_id
    ) WHERE line IS NOT NULL GROUP BY feed_path, route_id, line)
  GROUP BY feed_path, route_id
) l ON l.feed_path = r.feed_path AND l.route_id = r.route_id
