-- Typed timetable tables, derived directly from the raw tables.
stops_first AS (
  SELECT * FROM gtfs_stops
  QUALIFY row_number() OVER (PARTITION BY feed_path, stop_id ORDER BY row_num) = 1
),
stops_text AS (
  SELECT *,
    CASE WHEN starts_with(trim(stop_lat), '+') THEN substr(trim(stop_lat), 2) ELSE trim(stop_lat) END AS lat_t,
    CASE WHEN starts_with(trim(stop_lon), '+') THEN substr(trim(stop_lon), 2) ELSE trim(stop_lon) END AS lon_t
  FROM stops_first
),
stops_parsed AS (
  SELECT feed_path, stop_id, coalesce(stop_name, '') AS stop_name,
    CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(lat_t AS DOUBLE) END AS stop_lat,
    CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(lon_t AS DOUBLE) END AS stop_lon,
    coalesce(CASE WHEN regexp_full_match(trim(location_type), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(location_type) AS INTEGER) END, 0) AS location_type,
    CASE WHEN trim(parent_station) <> '' THEN trim(parent_station) END AS parent_ref,
    CASE WHEN trim(zone_id) <> '' THEN zone_id END AS zone_id,
    coalesce(CASE WHEN regexp_full_match(trim(wheelchair_boarding), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(wheelchair_boarding) AS INTEGER) END, 0) AS wheelchair_boarding
  FROM stops_text
),
stops_ok AS (
  SELECT * FROM stops_parsed WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
),
typed_stops AS (
  SELECT s.feed_path, s.stop_id, s.stop_name, s.stop_lat, s.stop_lon, s.location_type,
    p.stop_id AS parent_station, s.zone_id, s.wheelchair_boarding
  FROM stops_ok s LEFT JOIN stops_ok p ON p.feed_path = s.feed_path AND p.stop_id = s.parent_ref
),
routes_first AS (
  SELECT * FROM gtfs_routes
  QUALIFY row_number() OVER (PARTITION BY feed_path, route_id ORDER BY row_num) = 1
),
trips_first AS (
  SELECT * FROM gtfs_trips
  QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id ORDER BY row_num) = 1
),
typed_trips AS (
  SELECT t.feed_path, t.trip_id, t.route_id,
    CASE WHEN trim(t.service_id) <> '' THEN t.service_id END AS service_id,
    coalesce(t.trip_headsign, '') AS trip_headsign,
    CASE WHEN trim(t.direction_id) <> '' THEN trim(t.direction_id) END AS direction_id,
    CASE WHEN trim(t.block_id) <> '' THEN t.block_id END AS block_id,
    CASE WHEN trim(t.shape_id) <> '' THEN t.shape_id END AS shape_id,
    t.row_num
  FROM trips_first t
  WHERE EXISTS (SELECT 1 FROM gtfs_routes r WHERE r.feed_path = t.feed_path AND r.route_id = t.route_id)
),
st_first AS (
  SELECT * FROM gtfs_stop_times
  QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id, stop_sequence ORDER BY row_num) = 1
),
st_text AS (
  SELECT *, trim(arrival_time) AS a_t, trim(departure_time) AS d_t, trim(stop_sequence) AS q_t FROM st_first
),
st_parsed AS (
  SELECT feed_path, row_num, trip_id, stop_id,
    CASE WHEN regexp_full_match(q_t, '[0-9]+') THEN TRY_CAST(q_t AS INTEGER) END AS seq,
    CASE WHEN regexp_full_match(a_t, '[0-9]+:[0-9]+:[0-9]+')
           THEN TRY_CAST(split_part(a_t, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(a_t, ':', 2) AS BIGINT) * 60
                + TRY_CAST(split_part(a_t, ':', 3) AS BIGINT)
         WHEN regexp_full_match(a_t, '[0-9]+:[0-9]+')
           THEN TRY_CAST(split_part(a_t, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(a_t, ':', 2) AS BIGINT) * 60
         WHEN regexp_full_match(a_t, '[0-9]+') THEN TRY_CAST(a_t AS BIGINT) END AS arrival_secs,
    CASE WHEN regexp_full_match(d_t, '[0-9]+:[0-9]+:[0-9]+')
           THEN TRY_CAST(split_part(d_t, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(d_t, ':', 2) AS BIGINT) * 60
                + TRY_CAST(split_part(d_t, ':', 3) AS BIGINT)
         WHEN regexp_full_match(d_t, '[0-9]+:[0-9]+')
           THEN TRY_CAST(split_part(d_t, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(d_t, ':', 2) AS BIGINT) * 60
         WHEN regexp_full_match(d_t, '[0-9]+') THEN TRY_CAST(d_t AS BIGINT) END AS departure_secs,
    (a_t IS NOT NULL AND a_t <> '') AS a_given,
    (d_t IS NOT NULL AND d_t <> '') AS d_given,
    CASE WHEN regexp_full_match(trim(shape_dist_traveled), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(shape_dist_traveled) AS DOUBLE) END AS shape_dist_traveled
  FROM st_text
),
st_ok AS (
  SELECT p.* FROM st_parsed p
  WHERE p.seq IS NOT NULL
    AND NOT (p.a_given AND p.arrival_secs IS NULL) AND NOT (p.d_given AND p.departure_secs IS NULL)
    AND EXISTS (SELECT 1 FROM typed_trips t WHERE t.feed_path = p.feed_path AND t.trip_id = p.trip_id)
    AND EXISTS (SELECT 1 FROM typed_stops s WHERE s.feed_path = p.feed_path AND s.stop_id = p.stop_id)
),
typed_stop_times AS (
  SELECT feed_path, trip_id, seq AS stop_sequence, stop_id, CAST(arrival_secs AS INTEGER) AS arrival_secs,
    CAST(departure_secs AS INTEGER) AS departure_secs,
    CASE WHEN departure_secs IS NOT NULL THEN
      lpad(CAST(departure_secs // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((departure_secs % 3600) // 60 AS VARCHAR), 2, '0')
      || ':' || lpad(CAST(departure_secs % 60 AS VARCHAR), 2, '0') END AS departure_text,
    shape_dist_traveled
  FROM st_ok
  QUALIFY row_number() OVER (PARTITION BY feed_path, trip_id, seq ORDER BY row_num) = 1
),
cal_first AS (
  SELECT * FROM gtfs_calendar
  QUALIFY row_number() OVER (PARTITION BY feed_path, service_id ORDER BY row_num) = 1
),
cal_kept AS (
  SELECT feed_path, service_id,
    coalesce(monday = '1', false) AS monday, coalesce(tuesday = '1', false) AS tuesday,
    coalesce(wednesday = '1', false) AS wednesday, coalesce(thursday = '1', false) AS thursday,
    coalesce(friday = '1', false) AS friday, coalesce(saturday = '1', false) AS saturday,
    coalesce(sunday = '1', false) AS sunday,
    CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN CAST(TRY_STRPTIME(start_date, '%Y%m%d') AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN CAST(TRY_STRPTIME(end_date, '%Y%m%d') AS DATE) END AS end_date,
    true AS from_calendar
  FROM cal_first WHERE trim(service_id) <> ''
),
service_calendar AS (
  SELECT * FROM cal_kept
  UNION ALL
  SELECT DISTINCT m.feed_path, m.service_id, true, true, true, true, true, true, true,
    CAST(NULL AS DATE), CAST(NULL AS DATE), false
  FROM (SELECT feed_path, service_id FROM gtfs_calendar_dates UNION SELECT feed_path, service_id FROM gtfs_trips) m
  WHERE trim(m.service_id) <> ''
    AND NOT EXISTS (SELECT 1 FROM cal_kept c WHERE c.feed_path = m.feed_path AND c.service_id = m.service_id)
),
service_days AS (
  SELECT CAST(d AS DATE) AS service_date, s.feed_path, s.service_id
  FROM service_calendar s, generate_series(s.start_date, s.end_date, INTERVAL 1 DAY) AS g(d)
  WHERE s.start_date IS NOT NULL AND s.end_date IS NOT NULL
    AND [s.monday, s.tuesday, s.wednesday, s.thursday, s.friday, s.saturday, s.sunday][isodow(CAST(d AS DATE))]
    AND NOT EXISTS (SELECT 1 FROM gtfs_calendar_dates x WHERE x.feed_path = s.feed_path
                    AND x.service_id = s.service_id AND x.date = strftime(CAST(d AS DATE), '%Y%m%d'))
)
