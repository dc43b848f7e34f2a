SELECT 'yellow_trips' AS target, 'VendorID' AS column_name, count(*) FILTER (WHERE VendorID IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE VendorID IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'tpep_pickup_datetime' AS column_name, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'tpep_dropoff_datetime' AS column_name, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'passenger_count' AS column_name, count(*) FILTER (WHERE passenger_count IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE passenger_count IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'trip_distance' AS column_name, count(*) FILTER (WHERE trip_distance IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE trip_distance IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'RatecodeID' AS column_name, count(*) FILTER (WHERE RatecodeID IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE RatecodeID IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'store_and_fwd_flag' AS column_name, count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE store_and_fwd_flag IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'PULocationID' AS column_name, count(*) FILTER (WHERE PULocationID IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE PULocationID IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'DOLocationID' AS column_name, count(*) FILTER (WHERE DOLocationID IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE DOLocationID IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE payment_type IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'fare_amount' AS column_name, count(*) FILTER (WHERE fare_amount IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE fare_amount IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'extra' AS column_name, count(*) FILTER (WHERE extra IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE extra IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'mta_tax' AS column_name, count(*) FILTER (WHERE mta_tax IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE mta_tax IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'tip_amount' AS column_name, count(*) FILTER (WHERE tip_amount IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE tip_amount IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'tolls_amount' AS column_name, count(*) FILTER (WHERE tolls_amount IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE tolls_amount IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'improvement_surcharge' AS column_name, count(*) FILTER (WHERE improvement_surcharge IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE improvement_surcharge IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE total_amount IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS target, 'congestion_surcharge' AS column_name, count(*) FILTER (WHERE congestion_surcharge IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE congestion_surcharge IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM yellow_trips
