-- with typed tables
SELECT t.feed_path, t.trip_id, t.shape_id, p.seq AS shape_pt_sequence, p.lat, p.lon, p.shape_dist_traveled
FROM typed_trips t JOIN (
  SELECT * FROM (
    SELECT feed_path, row_num, shape_id,
      CASE WHEN regexp_full_match(trim(shape_pt_sequence), '[+-]?[0-9]+') THEN TRY_CAST(trim(shape_pt_sequence) AS INTEGER) END AS seq,
      CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
      CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lon_t AS DOUBLE) END AS lon,
      CASE WHEN regexp_full_match(trim(shape_dist_traveled), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(shape_dist_traveled) AS DOUBLE) END AS shape_dist_traveled
    FROM (SELECT *,
            CASE WHEN starts_with(trim(shape_pt_lat), '+') THEN substr(trim(shape_pt_lat), 2) ELSE trim(shape_pt_lat) END AS lat_t,
            CASE WHEN starts_with(trim(shape_pt_lon), '+') THEN substr(trim(shape_pt_lon), 2) ELSE trim(shape_pt_lon) END AS lon_t
          FROM gtfs_shapes))
  WHERE seq IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_path, shape_id, seq ORDER BY row_num) = 1
) p ON p.feed_path = t.feed_path AND p.shape_id = t.shape_id
