-- Hourly green and yellow revenue from 2020 side by side, named by zone.
WITH g AS (
  SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
         CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS amount, count(*) AS number_records
  FROM green_trips WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2
), y AS (
  SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS hour, PULocationID AS zone,
         CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS amount, count(*) AS number_records
  FROM yellow_trips WHERE timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2
), j AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
         g.amount AS green_amount, g.number_records AS green_number_records,
         y.amount AS yellow_amount, y.number_records AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
)
SELECT j.hour, j.green_amount, j.green_number_records, j.yellow_amount, j.yellow_number_records,
       z.Borough, z.Zone AS zone_name, z.service_zone
FROM j JOIN taxi_zones z ON j.zone = z.LocationID
