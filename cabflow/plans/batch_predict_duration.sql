SELECT VendorID, timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime, PULocationID, DOLocationID,
       trip_distance, trip_distance * 5.0 AS predicted_duration
FROM green_trips
