SELECT CAST(dispatching_base_num AS VARCHAR) AS dispatching_base_num,
       pickup_datetime,
       dropOff_datetime AS dropoff_datetime,
       CAST(PUlocationID AS INTEGER) AS pickup_location_id,
       CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
       CAST(SR_Flag AS VARCHAR) AS sr_flag,
       CAST(Affiliated_base_number AS VARCHAR) AS affiliated_base_number
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
