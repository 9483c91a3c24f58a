-- with typed tables
-- with realtime tables
-- with history tables
SELECT t.trip_id, coalesce(o.n, 0) AS observations, coalesce(o.n, 0) > 0 AS seen
FROM (SELECT DISTINCT trip_id FROM profile_text) t
LEFT JOIN (SELECT trip_id, count(*) AS n FROM observations GROUP BY trip_id) o ON o.trip_id = t.trip_id
