-- uses: fact_trips
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, count(*) AS trips FROM fact_trips GROUP BY 1, 2
