-- uses: stg_fhv_trips, dim_zones
WITH z AS (SELECT * FROM dim_zones WHERE borough <> 'Unknown')
SELECT s.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM stg_fhv_trips s JOIN z pz ON s.pickup_locationid = pz.locationid
                     JOIN z dz ON s.dropoff_locationid = dz.locationid
