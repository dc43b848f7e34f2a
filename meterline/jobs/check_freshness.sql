WITH n AS (
    SELECT 'green_trips' AS source, 'lpep_pickup_datetime' AS loaded_at_column, max(lpep_pickup_datetime) AS newest FROM green_trips
    UNION ALL SELECT 'yellow_trips', 'tpep_pickup_datetime', max(tpep_pickup_datetime) FROM yellow_trips
    UNION ALL SELECT 'fhv_trips', 'pickup_datetime', max(pickup_datetime) FROM fhv_trips
), a AS (
    SELECT *, (epoch_us(TIMESTAMP '2021-01-02 00:00:00') - epoch_us(newest)) / 3600000000.0 AS age_hours FROM n
)
SELECT source, loaded_at_column, newest, CAST(age_hours AS DOUBLE) AS age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM a
