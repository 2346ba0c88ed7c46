-- Median and 90th percentile of the travel time between every two known zones.
WITH trips AS (
  SELECT PULocationID, DOLocationID, lpep_pickup_datetime AS t0, lpep_dropoff_datetime AS t1 FROM green_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
), timed AS (
  SELECT t.PULocationID, t.DOLocationID, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, epoch_us(t1) - epoch_us(t0) AS us
  FROM trips t
  JOIN taxi_zones p ON t.PULocationID = p.LocationID AND p.Borough <> 'Unknown'
  JOIN taxi_zones d ON t.DOLocationID = d.LocationID AND d.Borough <> 'Unknown'
  WHERE t1 > t0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY us) AS place,
         count(*) OVER (PARTITION BY PULocationID, DOLocationID) AS n
  FROM timed
)
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID, pickup_zone, dropoff_zone,
       count(*) AS trips, min(us) FILTER (2 * place >= n) / 1e6 AS median_seconds,
       min(us) FILTER (10 * place >= 9 * n) / 1e6 AS p90_seconds
FROM ranked GROUP BY 1, 2, 3, 4
