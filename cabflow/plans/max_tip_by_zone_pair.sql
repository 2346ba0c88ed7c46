SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, max(g.tip_amount) AS max_tip_amount
FROM green_trips g JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
                   JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 74)
GROUP BY 1, 2 ORDER BY 3 DESC NULLS LAST
