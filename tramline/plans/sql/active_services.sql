-- with typed tables
SELECT * FROM service_days WHERE service_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-31'
