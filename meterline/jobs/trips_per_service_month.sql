SELECT 'yellow' AS service, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips
FROM yellow_trips GROUP BY 1, 2
UNION ALL
SELECT 'green', CAST(date_trunc('month', lpep_pickup_datetime) AS DATE), count(*) FROM green_trips GROUP BY 1, 2
UNION ALL
SELECT 'fhv', CAST(date_trunc('month', pickup_datetime) AS DATE), count(*) FROM fhv_trips GROUP BY 1, 2
UNION ALL
SELECT 'fhvhv', CAST(date_trunc('month', pickup_datetime) AS DATE), count(*) FROM hvfhv_trips GROUP BY 1, 2
