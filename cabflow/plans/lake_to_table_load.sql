SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, coalesce(passenger_count, 0) AS passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips
WHERE timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2019-02-01 00:00:00'
  AND timezone('UTC', tpep_pickup_datetime) < TIMESTAMP '2019-04-01 00:00:00'
