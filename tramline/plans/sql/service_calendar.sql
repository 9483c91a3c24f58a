-- with typed tables
SELECT * FROM service_calendar
