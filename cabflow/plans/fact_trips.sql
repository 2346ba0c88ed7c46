-- uses: stg_green_trips, stg_yellow_trips, dim_zones
WITH u AS (
  SELECT *, 'Green' AS service_type FROM stg_green_trips
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM stg_yellow_trips
), z AS (SELECT * FROM dim_zones WHERE borough <> 'Unknown')
SELECT u.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM u JOIN z pz ON u.pickup_locationid = pz.locationid
       JOIN z dz ON u.dropoff_locationid = dz.locationid
