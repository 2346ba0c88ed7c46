SELECT count(*) AS trips FROM green_trips
WHERE CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) = DATE '2019-01-15'
  AND CAST(timezone('UTC', lpep_dropoff_datetime) AS DATE) = DATE '2019-01-15'
