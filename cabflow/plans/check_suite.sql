-- uses: stg_green_trips, stg_yellow_trips, monthly_zone_revenue
WITH checks AS (
  SELECT 'stg_green_trips' AS model, 'tripid' AS "column", 'unique' AS "check", 'warn' AS severity,
         (SELECT count(*) FROM (SELECT tripid FROM stg_green_trips WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_green_trips', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM stg_green_trips WHERE tripid IS NULL)
  UNION ALL SELECT 'stg_green_trips', 'pickup_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM stg_green_trips WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL SELECT 'stg_green_trips', 'dropoff_locationid', 'relationships', 'error',
         (SELECT count(*) FROM stg_green_trips WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL SELECT 'stg_green_trips', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(DISTINCT payment_type) FROM stg_green_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (1,2,3,4,5,6))
  UNION ALL SELECT 'stg_yellow_trips', 'tripid', 'unique', 'warn',
         (SELECT count(*) FROM (SELECT tripid FROM stg_yellow_trips WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_yellow_trips', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM stg_yellow_trips WHERE tripid IS NULL)
  UNION ALL SELECT 'stg_yellow_trips', 'pickup_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM stg_yellow_trips WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL SELECT 'stg_yellow_trips', 'dropoff_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM stg_yellow_trips WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL SELECT 'stg_yellow_trips', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(DISTINCT payment_type) FROM stg_yellow_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (1,2,3,4,5,6))
  UNION ALL SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null', 'error',
         (SELECT count(*) FROM monthly_zone_revenue WHERE revenue_monthly_total_amount IS NULL)
)
SELECT model, "column", "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
