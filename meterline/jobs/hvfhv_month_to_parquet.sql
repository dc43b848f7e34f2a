SELECT * FROM hvfhv_trips
WHERE pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2020-02-01 00:00:00'
