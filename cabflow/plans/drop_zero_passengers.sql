SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips WHERE passenger_count IS DISTINCT FROM 0
