SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS FLOAT) AS trip_distance, CAST(payment_type AS INTEGER) AS payment_type,
       CAST(total_amount AS FLOAT) AS total_amount
FROM yellow_trips
WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
  AND payment_type IS NOT NULL AND total_amount IS NOT NULL
