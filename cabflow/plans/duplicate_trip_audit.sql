WITH versions AS (
  SELECT 'Green' AS service_type, VendorID, lpep_pickup_datetime AS pickup, CAST(coalesce(total_amount, 0) AS DECIMAL(38, 9)) AS total, copies
  FROM (SELECT *, count(*) AS copies FROM green_trips WHERE VendorID IS NOT NULL GROUP BY ALL)
  UNION ALL
  SELECT 'Yellow', VendorID, tpep_pickup_datetime, CAST(coalesce(total_amount, 0) AS DECIMAL(38, 9)), copies
  FROM (SELECT *, count(*) AS copies FROM yellow_trips WHERE VendorID IS NOT NULL GROUP BY ALL)
), trips AS (
  SELECT service_type, pickup, sum(copies) AS source_rows, count(*) AS versions, min(total) AS low, max(total) AS high
  FROM versions GROUP BY service_type, VendorID, pickup
)
SELECT service_type, date_trunc('month', pickup) AS revenue_month, CAST(sum(source_rows) AS BIGINT) AS source_rows, count(*) AS trips,
  CAST(sum(source_rows - versions) AS BIGINT) AS surplus_copies, count(*) FILTER (versions > 1) AS conflicting_trips,
  CAST(sum(low) AS DOUBLE) AS lowest_total, CAST(sum(high) AS DOUBLE) AS highest_total
FROM trips GROUP BY 1, 2
