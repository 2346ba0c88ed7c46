SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
       CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue, count(*) AS count
FROM green_trips WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
