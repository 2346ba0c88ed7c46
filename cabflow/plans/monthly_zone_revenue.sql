-- uses: fact_trips
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       CAST(sum(fare_amount) AS DOUBLE) AS revenue_monthly_fare,
       CAST(sum(extra) AS DOUBLE) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DOUBLE) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DOUBLE) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DOUBLE) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DOUBLE) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DOUBLE) AS revenue_monthly_total_amount,
       CAST(sum(congestion_surcharge) AS DOUBLE) AS revenue_monthly_congestion_surcharge,
       count(*) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM fact_trips
GROUP BY 1, 2, 3
