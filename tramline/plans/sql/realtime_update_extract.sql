-- with realtime tables
SELECT * FROM rt_updates
