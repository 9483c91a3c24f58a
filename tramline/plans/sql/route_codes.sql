-- with typed tables
-- with realtime tables
-- with history tables
SELECT route_id, CAST(row_number() OVER (ORDER BY route_id) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT route_id FROM training WHERE route_id IS NOT NULL)
