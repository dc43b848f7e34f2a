SELECT CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' ELSE 'e/' END) || CASE WHEN length(to_hex(n)) < 3 THEN lpad(lower(to_hex(n)), 3, '0') ELSE lower(to_hex(n)) END END AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM (SELECT *, TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) AS n FROM hvfhv_trips)
