SELECT count(DISTINCT PULocationID) AS zones FROM yellow_trips
