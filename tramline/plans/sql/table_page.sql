-- with typed tables
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY feed_path, trip_id) AS position, feed_path, trip_id, route_id, service_id,
    count(*) OVER () AS total
  FROM typed_trips
) WHERE position BETWEEN 51 AND 75
