SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID
FROM hvfhv_trips
WHERE hvfhs_license_num = 'HV0102'
