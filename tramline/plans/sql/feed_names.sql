WITH a AS (
  SELECT feed_path, agency_name FROM gtfs_agency
  QUALIFY row_number() OVER (PARTITION BY feed_path ORDER BY row_num) = 1
), c AS (
  SELECT feed_path, start_date FROM gtfs_calendar
  QUALIFY row_number() OVER (PARTITION BY feed_path ORDER BY row_num) = 1
)
SELECT a.feed_path,
  CASE WHEN regexp_full_match(c.start_date, '[0-9]{8}') AND TRY_STRPTIME(c.start_date, '%Y%m%d') IS NOT NULL
       THEN a.agency_name || ' starting ' || strftime(TRY_STRPTIME(c.start_date, '%Y%m%d'), '%Y-%m-%d') END AS feed_name
FROM a LEFT JOIN c ON c.feed_path = a.feed_path
