-- uses: stg_green_trips, stg_yellow_trips, fact_trips, stg_fhv_trips, fact_fhv_trips
SELECT 'stg_green_trips' AS model, count(*) AS row_count FROM stg_green_trips
UNION ALL SELECT 'stg_yellow_trips', count(*) FROM stg_yellow_trips
UNION ALL SELECT 'fact_trips', count(*) FROM fact_trips
  WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
UNION ALL SELECT 'stg_fhv_trips', count(*) FROM stg_fhv_trips
UNION ALL SELECT 'fact_fhv_trips', count(*) FROM fact_fhv_trips
