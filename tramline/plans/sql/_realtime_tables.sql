-- Realtime documents parsed with DuckDB's JSON functions, flattened and matched to timetable routes.
rt_docs AS (
  SELECT snapshot_id, received_at, data,
    json_valid(data) AND json_type(data) = 'OBJECT' AS is_object
  FROM rt_snapshots
),
rt_classified AS (
  SELECT snapshot_id, received_at, data,
    CASE
      WHEN is_object AND trim(json_extract_string(data, '$.statusCode')) = '429' THEN 'rate_limited'
      WHEN is_object AND json_type(data, '$.header') = 'OBJECT'
           AND regexp_full_match(trim(json_extract_string(data, '$.header.timestamp')), '-?[0-9]+') THEN 'ok'
      ELSE 'invalid' END AS status,
    CASE WHEN is_object THEN trim(json_extract_string(data, '$.header.timestamp')) END AS ts_text
  FROM rt_docs
),
rt_ok AS (
  SELECT snapshot_id, received_at, data, CAST(to_timestamp(CAST(ts_text AS BIGINT)) AS TIMESTAMP) AS header_time
  FROM rt_classified WHERE status = 'ok'
),
rt_entities AS (
  SELECT snapshot_id, header_time, i AS entity_index, json_extract(data, '$.entity[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(data, '$.entity'), 0) AS BIGINT))) AS i FROM rt_ok)
),
rt_trip_updates AS (
  SELECT snapshot_id, header_time, entity_index,
    CASE WHEN json_type(e, '$.trip_update') = 'OBJECT' THEN json_extract(e, '$.trip_update')
         WHEN json_type(e, '$.tripUpdate') = 'OBJECT' THEN json_extract(e, '$.tripUpdate') END AS tu
  FROM rt_entities
),
rt_trips AS (
  SELECT snapshot_id, header_time, entity_index, tu,
    coalesce(json_extract_string(tu, '$.trip.trip_id'), json_extract_string(tu, '$.trip.tripId')) AS trip_id,
    coalesce(json_extract_string(tu, '$.trip.route_id'), json_extract_string(tu, '$.trip.routeId')) AS route_id,
    coalesce(json_extract_string(tu, '$.trip.start_date'), json_extract_string(tu, '$.trip.startDate')) AS start_date,
    coalesce(json_extract_string(tu, '$.trip.start_time'), json_extract_string(tu, '$.trip.startTime')) AS start_time,
    CASE WHEN json_type(tu, '$.stop_time_update') = 'ARRAY' THEN json_extract(tu, '$.stop_time_update')
         WHEN json_type(tu, '$.stopTimeUpdate') = 'ARRAY' THEN json_extract(tu, '$.stopTimeUpdate') END AS ups
  FROM rt_trip_updates WHERE tu IS NOT NULL
),
rt_flat AS (
  SELECT snapshot_id, CAST(entity_index AS INTEGER) AS entity_index, CAST(j AS INTEGER) AS update_index,
    trip_id, route_id, start_date, start_time,
    coalesce(TRY_CAST(coalesce(json_extract_string(u, '$.stop_sequence'), json_extract_string(u, '$.stopSequence'))
                      AS INTEGER), 0) AS stop_sequence,
    coalesce(json_extract_string(u, '$.stop_id'), json_extract_string(u, '$.stopId')) AS stop_id,
    coalesce(TRY_CAST(json_extract_string(u, '$.arrival.delay') AS INTEGER), 0) AS arrival,
    coalesce(TRY_CAST(json_extract_string(u, '$.departure.delay') AS INTEGER), 0) AS departure,
    header_time AS timestamp
  FROM (SELECT *, json_extract(ups, '$[' || j || ']') AS u
        FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(ups), 0) AS BIGINT))) AS j FROM rt_trips))
),
rt_route_candidates AS (
  SELECT feed_path, row_num, route_id FROM gtfs_routes
  QUALIFY row_number() OVER (PARTITION BY feed_path, route_id ORDER BY row_num) = 1
),
rt_route_ids AS (
  SELECT DISTINCT route_id AS rid, string_split(route_id, '-') AS p FROM rt_flat WHERE route_id IS NOT NULL
),
rt_route_matches AS (
  SELECT rid AS realtime_route_id, feed_path, route_id FROM (
    SELECT r.rid, c.feed_path, c.route_id,
      row_number() OVER (PARTITION BY r.rid ORDER BY c.feed_path, c.row_num) AS rn
    FROM rt_route_ids r JOIN rt_route_candidates c
      ON len(r.p) = 4 AND (starts_with(c.route_id, r.rid) OR starts_with(c.route_id,
           r.p[1] || '-' || r.p[2] || '-' || CASE r.p[3] WHEN 'b12' THEN 'd12' WHEN 'd12' THEN 'b12'
             WHEN 'gad' THEN 'ga2' WHEN 'ga2' THEN 'gad' ELSE r.p[3] END || '-' || r.p[4]))
  ) WHERE rn = 1
),
rt_updates AS (
  SELECT f.trip_id, m.route_id, f.start_date, f.start_time, f.stop_sequence, f.departure, f.arrival, f.stop_id,
    min(f.timestamp) AS timestamp
  FROM rt_flat f JOIN rt_route_matches m ON m.realtime_route_id = f.route_id
  GROUP BY ALL
)
