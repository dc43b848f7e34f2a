SELECT CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' ELSE 'e/' END)
                 || CASE WHEN length(to_hex(n)) < 3 THEN lpad(lower(to_hex(n)), 3, '0') ELSE lower(to_hex(n)) END
       END AS base_id,
       dispatching_base_num, pickup_month, trips, pickup_zones
FROM (
    SELECT dispatching_base_num, TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) AS n,
           CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           count(*) AS trips, count(DISTINCT PULocationID) AS pickup_zones
    FROM hvfhv_trips
    GROUP BY dispatching_base_num, 3
)
