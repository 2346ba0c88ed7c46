-- Staged FHV trips picked up in 2019; no dedup.
SELECT dispatching_base_num, Affiliated_base_number,
       CAST(PUlocationID AS BIGINT) AS pickup_locationid, CAST(DOlocationID AS BIGINT) AS dropoff_locationid,
       timezone('UTC', pickup_datetime) AS pickup_datetime, timezone('UTC', dropOff_datetime) AS dropoff_datetime,
       CAST(SR_Flag AS BIGINT) AS SR_Flag
FROM fhv_trips
WHERE CAST(timezone('UTC', pickup_datetime) AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
