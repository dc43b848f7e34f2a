SELECT count(*) AS trips
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
  AND pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2020-01-01 00:00:00'
