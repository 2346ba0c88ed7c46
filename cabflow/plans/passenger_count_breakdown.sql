SELECT passenger_count, count(*) AS trips FROM green_trips
WHERE CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) = DATE '2019-01-01' AND passenger_count IN (2, 3)
GROUP BY 1
