-- Waits from each dropoff to the first pickup of its zone at or after it, by zone and hour of day.
WITH trips AS (
  SELECT PULocationID, DOLocationID, lpep_pickup_datetime AS t0, lpep_dropoff_datetime AS t1 FROM green_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
), dropoffs AS (
  SELECT z.LocationID, z.Zone, t.t1 FROM trips t JOIN taxi_zones z ON t.DOLocationID = z.LocationID
  WHERE z.Borough <> 'Unknown' AND t.t1 > t.t0
), waits AS (
  SELECT d.LocationID, d.Zone, hour(d.t1) AS h, epoch_us(p.t0) - epoch_us(d.t1) AS us
  FROM dropoffs d ASOF LEFT JOIN (SELECT DISTINCT PULocationID, t0 FROM trips WHERE t0 IS NOT NULL) p
    ON d.LocationID = p.PULocationID AND d.t1 <= p.t0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY LocationID, h ORDER BY us NULLS LAST) AS place,
         count(us) OVER (PARTITION BY LocationID, h) AS n
  FROM waits
)
SELECT LocationID, CAST(h AS INTEGER) AS dropoff_hour, Zone, count(*) AS dropoffs,
       count(*) FILTER (us < 660000000) AS soon_followed, min(us) FILTER (2 * place >= n) / 1e6 AS median_wait_seconds
FROM ranked GROUP BY 1, 2, 3
