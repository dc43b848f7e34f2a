SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid, DOLocationID AS dolocationid,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, CAST(NULL AS VARCHAR) AS ehail_fee, CAST(NULL AS INTEGER) AS trip_type,
       'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime,
       TIMESTAMP '2021-01-01 00:00:00' AS extracted_at
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'
