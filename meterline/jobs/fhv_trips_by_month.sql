SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
GROUP BY 1
