-- uses: trips_union_common
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       CAST(sum(CAST(fare_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_fare,
       CAST(sum(CAST(extra AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_extra,
       CAST(sum(CAST(mta_tax AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_mta_tax,
       CAST(sum(CAST(tip_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_tip_amount,
       CAST(sum(CAST(tolls_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_tolls_amount,
       CAST(sum(CAST(improvement_surcharge AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
       CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_total_amount,
       CAST(sum(CAST(congestion_surcharge AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(CAST(trip_distance AS DECIMAL(38,9))) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM trips_union_common
GROUP BY 1, 2, 3
