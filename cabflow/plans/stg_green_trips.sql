-- Staged green trips: one row per (vendor, pickup time), first in column order, nulls first.
WITH src AS (
  SELECT VendorID, timezone('UTC', lpep_pickup_datetime) AS pu, timezone('UTC', lpep_dropoff_datetime) AS dof,
         store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
         total_amount, payment_type, trip_type, congestion_surcharge
  FROM green_trips WHERE VendorID IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, pu ORDER BY
    dof ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, RatecodeID ASC NULLS FIRST,
    PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST, passenger_count ASC NULLS FIRST,
    trip_distance ASC NULLS FIRST, fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST,
    tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST, ehail_fee ASC NULLS FIRST,
    improvement_surcharge ASC NULLS FIRST, total_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST,
    trip_type ASC NULLS FIRST, congestion_surcharge ASC NULLS FIRST) AS rn
  FROM src
)
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime(pu, '%Y-%m-%d %H:%M:%S')) AS tripid,
       CAST(VendorID AS BIGINT) AS vendorid, CAST(RatecodeID AS BIGINT) AS ratecodeid,
       CAST(PULocationID AS BIGINT) AS pickup_locationid, CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       pu AS pickup_datetime, dof AS dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, CAST(trip_type AS BIGINT) AS trip_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra,
       CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount, CAST(payment_type AS BIGINT) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description,
       CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
FROM ranked WHERE rn = 1
