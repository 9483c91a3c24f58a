-- with realtime tables
SELECT * FROM rt_route_matches
