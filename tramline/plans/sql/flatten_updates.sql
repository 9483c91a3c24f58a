-- with realtime tables
SELECT * FROM rt_flat
