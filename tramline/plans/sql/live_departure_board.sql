-- with typed tables
-- with realtime tables
SELECT b.feed_path, b.stop_id, b.departure_time, b.route_id, b.route_short_name, b.stop_sequence, b.trip_id,
  b.trip_headsign, b.direction_id,
  CASE WHEN lt.trip_id IS NOT NULL THEN coalesce((
    SELECT coalesce(TRY_CAST(json_extract_string(u.u, '$.arrival.delay') AS INTEGER), 0)
    FROM (SELECT j, json_extract(lt.ups, '$[' || j || ']') AS u
          FROM unnest(range(CAST(coalesce(json_array_length(lt.ups), 0) AS BIGINT))) AS r(j)) u
    WHERE coalesce(TRY_CAST(coalesce(json_extract_string(u.u, '$.stop_sequence'),
                                     json_extract_string(u.u, '$.stopSequence')) AS INTEGER), 0) <= b.stop_sequence
      AND json_type(u.u, '$.arrival') = 'OBJECT'
    ORDER BY u.j DESC LIMIT 1), 0) END AS arrival_delay,
  CASE WHEN lt.trip_id IS NOT NULL THEN coalesce((
    SELECT coalesce(TRY_CAST(json_extract_string(u.u, '$.departure.delay') AS INTEGER), 0)
    FROM (SELECT j, json_extract(lt.ups, '$[' || j || ']') AS u
          FROM unnest(range(CAST(coalesce(json_array_length(lt.ups), 0) AS BIGINT))) AS r(j)) u
    WHERE coalesce(TRY_CAST(coalesce(json_extract_string(u.u, '$.stop_sequence'),
                                     json_extract_string(u.u, '$.stopSequence')) AS INTEGER), 0) <= b.stop_sequence
      AND json_type(u.u, '$.departure') = 'OBJECT'
    ORDER BY u.j DESC LIMIT 1), 0) END AS departure_delay
FROM (
  SELECT st.feed_path, st.stop_id,
    lpad(CAST((st.departure_secs % 86400) // 3600 AS VARCHAR), 2, '0') || ':'
      || lpad(CAST((st.departure_secs % 3600) // 60 AS VARCHAR), 2, '0') || ':'
      || lpad(CAST(st.departure_secs % 60 AS VARCHAR), 2, '0') AS departure_time,
    t.route_id, coalesce(r.route_short_name, '') AS route_short_name, st.stop_sequence, st.trip_id,
    t.trip_headsign, t.direction_id
  FROM typed_stop_times st
  JOIN typed_trips t ON t.feed_path = st.feed_path AND t.trip_id = st.trip_id
  JOIN routes_first r ON r.feed_path = t.feed_path AND r.route_id = t.route_id
  JOIN (SELECT CAST(timezone('Europe/Dublin', CAST(header_time AS TIMESTAMPTZ)) AS TIMESTAMP) AS t
   FROM rt_ok ORDER BY snapshot_id DESC LIMIT 1) clock ON true
  WHERE st.departure_secs IS NOT NULL
    AND st.departure_secs % 86400 BETWEEN
      hour(clock.t) * 3600 + minute(clock.t) * 60 + second(clock.t) - 900
      AND hour(clock.t) * 3600 + minute(clock.t) * 60 + second(clock.t) + 3600
    AND EXISTS (SELECT 1 FROM service_days a WHERE a.service_date = CAST(clock.t AS DATE)
                AND a.feed_path = t.feed_path AND a.service_id = t.service_id)
) b
LEFT JOIN (
  SELECT trip_id, ups FROM rt_trips
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM rt_ok)
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY entity_index DESC) = 1
) lt ON lt.trip_id = b.trip_id
