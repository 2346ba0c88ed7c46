SELECT dispatching_base_num, timezone('UTC', pickup_datetime) AS pickup_datetime,
       timezone('UTC', dropOff_datetime) AS dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
       Affiliated_base_number, CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date
FROM fhv_trips
