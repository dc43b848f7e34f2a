WITH requested AS (
    SELECT DISTINCT t.taxi_type, y.year, m.month
    FROM trip_slices,
         UNNEST(taxi_types) AS t(taxi_type),
         UNNEST(years) AS y(year),
         UNNEST(months) AS m(month)
),
loaded AS (
    SELECT DISTINCT 'yellow' AS taxi_type, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month FROM yellow_trips
    UNION
    SELECT DISTINCT 'green', year(lpep_pickup_datetime), month(lpep_pickup_datetime) FROM green_trips
    UNION
    SELECT DISTINCT 'fhv', year(pickup_datetime), month(pickup_datetime) FROM fhv_trips
    UNION
    SELECT DISTINCT 'fhvhv', year(pickup_datetime), month(pickup_datetime) FROM hvfhv_trips
)
SELECT r.taxi_type, CAST(r.year AS INTEGER) AS year, CAST(r.month AS INTEGER) AS month,
       CASE WHEN l.taxi_type IS NULL THEN 'new' ELSE 'existing' END AS status
FROM requested AS r
LEFT JOIN loaded AS l ON l.taxi_type = r.taxi_type AND l.year = r.year AND l.month = r.month
