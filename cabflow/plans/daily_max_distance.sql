SELECT CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) AS day, max(trip_distance) AS max_trip_distance
FROM green_trips GROUP BY 1 ORDER BY 2 DESC NULLS LAST
