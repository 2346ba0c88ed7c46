SELECT CAST(VendorID AS VARCHAR) AS vendorId, passenger_count, trip_distance, CAST(NULL AS BIGINT) AS pu_location_id
FROM yellow_trips
WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
