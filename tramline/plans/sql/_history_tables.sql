-- The schedule profile and matched observations, from the typed and realtime tables above.
profile AS (
  SELECT st.feed_path, st.trip_id, t.route_id, st.stop_id, CAST(st.stop_sequence AS BIGINT) AS stop_sequence,
    CASE WHEN t.direction_id IN ('0', '1') THEN CAST(t.direction_id AS BIGINT) END AS direction,
    CASE WHEN st.arrival_secs IS NOT NULL THEN
      lpad(CAST((st.arrival_secs % 86400) // 3600 AS VARCHAR), 2, '0') || ':'
      || lpad(CAST((st.arrival_secs % 3600) // 60 AS VARCHAR), 2, '0') || ':'
      || lpad(CAST(st.arrival_secs % 60 AS VARCHAR), 2, '0') END AS arrival_time,
    CASE WHEN st.departure_secs IS NOT NULL THEN
      lpad(CAST((st.departure_secs % 86400) // 3600 AS VARCHAR), 2, '0') || ':'
      || lpad(CAST((st.departure_secs % 3600) // 60 AS VARCHAR), 2, '0') || ':'
      || lpad(CAST(st.departure_secs % 60 AS VARCHAR), 2, '0') END AS departure_time,
    first_value(st.arrival_secs) OVER w AS start_secs,
    [sv.monday, sv.tuesday, sv.wednesday, sv.thursday, sv.friday, sv.saturday, sv.sunday] AS service_days,
    coalesce(st.shape_dist_traveled, 0.0) AS shape_dist_traveled,
    coalesce(st.shape_dist_traveled - lag(st.shape_dist_traveled) OVER w, 0.0) AS shape_dist_between,
    s.stop_lat AS lat, s.stop_lon AS lon,
    degrees(atan2(last_value(s.stop_lon) OVER wa - first_value(s.stop_lon) OVER wa,
                  last_value(s.stop_lat) OVER wa - first_value(s.stop_lat) OVER wa)) AS direction_angle
  FROM typed_stop_times st
  JOIN typed_trips t ON t.feed_path = st.feed_path AND t.trip_id = st.trip_id
  JOIN typed_stops s ON s.feed_path = st.feed_path AND s.stop_id = st.stop_id
  JOIN service_calendar sv ON sv.feed_path = t.feed_path AND sv.service_id = t.service_id
  WHERE EXISTS (SELECT 1 FROM routes_first r WHERE r.feed_path = t.feed_path AND r.route_id = t.route_id)
  WINDOW w AS (PARTITION BY st.feed_path, st.trip_id ORDER BY st.stop_sequence),
    wa AS (PARTITION BY st.feed_path, st.trip_id ORDER BY st.stop_sequence
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
profile_text AS (
  SELECT * EXCLUDE (start_secs),
    CASE WHEN start_secs IS NOT NULL THEN
      lpad(CAST((start_secs % 86400) // 3600 AS VARCHAR), 2, '0') || ':'
      || lpad(CAST((start_secs % 3600) // 60 AS VARCHAR), 2, '0') || ':'
      || lpad(CAST(start_secs % 60 AS VARCHAR), 2, '0') END AS start_time
  FROM profile
),
reports AS (
  SELECT *, CASE WHEN string_split(trip_id, '.')[5] = 'I' THEN 1 ELSE 0 END AS dir
  FROM rt_updates WHERE len(string_split(trip_id, '.')) = 5
),
observations AS (
  SELECT min(p.trip_id) AS trip_id, u.route_id, u.stop_id, u.stop_sequence, u.dir AS direction, u.start_date,
    u.start_time, u.arrival, u.departure, u.timestamp, p.arrival_time, p.departure_time, p.shape_dist_traveled,
    p.shape_dist_between, p.lat, p.lon, p.direction_angle
  FROM reports u
  JOIN profile_text p ON p.route_id = u.route_id AND p.stop_sequence = u.stop_sequence AND p.stop_id = u.stop_id
    AND p.start_time = u.start_time AND p.direction = u.dir
  WHERE regexp_full_match(u.start_date, '[0-9]{8}') AND TRY_STRPTIME(u.start_date, '%Y%m%d') IS NOT NULL
    AND p.service_days[isodow(CAST(TRY_STRPTIME(u.start_date, '%Y%m%d') AS DATE))]
  GROUP BY ALL
),
calendared AS (
  SELECT *,
    CAST(isodow(CAST(TRY_STRPTIME(start_date, '%Y%m%d') AS DATE)
      + CASE WHEN s_secs > a_secs THEN 1 ELSE 0 END) - 1 AS INTEGER) AS arr_dow,
    CAST(a_secs // 3600 AS INTEGER) AS arr_hour, CAST((a_secs % 3600) // 60 AS INTEGER) AS arr_minute,
    CAST(a_secs % 60 AS INTEGER) AS arr_second
  FROM (SELECT *,
          CAST(split_part(arrival_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INTEGER) * 60
            + CAST(split_part(arrival_time, ':', 3) AS INTEGER) AS a_secs,
          CAST(split_part(start_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(start_time, ':', 2) AS INTEGER) * 60
            + CAST(split_part(start_time, ':', 3) AS INTEGER) AS s_secs
        FROM observations WHERE arrival_time IS NOT NULL AND start_time IS NOT NULL)
),
training AS (
  SELECT c.route_id, c.stop_id, c.stop_sequence, c.timestamp, c.arrival / 60.0 AS arrival, c.shape_dist_traveled,
    c.shape_dist_between, h.arrival_mean
  FROM calendared c
  LEFT JOIN (
    SELECT route_id, stop_id, arr_dow, arr_hour, direction, stop_sequence, avg(arrival / 60.0) AS arrival_mean
    FROM calendared WHERE arrival BETWEEN -1200 AND 1200 AND departure BETWEEN -1200 AND 1200
    GROUP BY route_id, stop_id, arr_dow, arr_hour, direction, stop_sequence
  ) h ON h.route_id = c.route_id AND h.stop_id = c.stop_id AND h.arr_dow = c.arr_dow AND h.arr_hour = c.arr_hour
     AND h.direction = c.direction AND h.stop_sequence = c.stop_sequence
  WHERE c.arrival BETWEEN -1200 AND 1200 AND c.departure BETWEEN -1200 AND 1200
)
