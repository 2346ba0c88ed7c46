SELECT VendorID, timezone('UTC', lpep_pickup_datetime) AS pickup_datetime, timezone('UTC', lpep_dropoff_datetime) AS dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
       congestion_surcharge, 'green' AS service_type
FROM green_trips
UNION ALL
SELECT VendorID, timezone('UTC', tpep_pickup_datetime), timezone('UTC', tpep_dropoff_datetime),
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
       congestion_surcharge, 'yellow'
FROM yellow_trips
