-- with typed tables
SELECT r.feed_path, r.route_id, r.route_short_name, r.route_long_name
FROM routes_first r
WHERE contains(lower(r.route_short_name), lower('1'))
  AND EXISTS (SELECT 1 FROM typed_trips t JOIN service_days a
                ON a.feed_path = t.feed_path AND a.service_id = t.service_id AND a.service_date = DATE '2024-03-13'
              WHERE t.feed_path = r.feed_path AND t.route_id = r.route_id)
