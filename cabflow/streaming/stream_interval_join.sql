-- uses: rides_json_objects
WITH rides AS (
  SELECT key, ts, "partition", "offset",
         json_extract_string(value, '$.VendorID') AS v,
         try_strptime(replace(json_extract_string(value, '$.tpep_dropoff_datetime'), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS dropoffTime
  FROM rides_json_objects WHERE key IS NOT NULL
), rs AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM rides
), p0 AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts,
         json_extract_string(value, '$.PULocationID') AS pu,
         try_strptime(replace(json_extract_string(value, '$.tpep_pickup_datetime'), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS pickupTime
  FROM ride_messages
  WHERE topic = 'rides_pickup_location' AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
), p1 AS (
  SELECT *, CASE WHEN regexp_full_match(pu, '[+-]?[0-9]+') THEN TRY_CAST(pu AS BIGINT) END AS PULocationID FROM p0
), ps AS (
  SELECT *, CAST(PULocationID AS VARCHAR) AS key,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM p1 WHERE PULocationID IS NOT NULL
)
SELECT CASE WHEN regexp_full_match(r.v, '[+-]?[0-9]+') THEN TRY_CAST(r.v AS BIGINT) END AS VendorID,
       p.PULocationID, p.pickupTime, r.dropoffTime
FROM rs r JOIN ps p ON r.key = p.key
 AND abs(epoch_us(r.ts) - epoch_us(p.ts)) <= 1200000000
WHERE (r.st IS NULL OR r.ts >= r.st - INTERVAL 25 MINUTE)
  AND (p.st IS NULL OR p.ts >= p.st - INTERVAL 25 MINUTE)
  AND abs(epoch(p.pickupTime) - epoch(r.dropoffTime)) < 660
