WITH t AS (SELECT *, passenger_count IS DISTINCT FROM 0 AS keep FROM yellow_trips),
stages AS (SELECT 'raw' AS stage, * FROM t UNION ALL SELECT 'clean', * FROM t WHERE keep),
cols AS (
  SELECT stage, 'VendorID' AS "column", 'bigint' AS data_type, count(*) AS row_count, count(*) - count(VendorID) AS null_count, count_if(VendorID = 0) AS zero_count FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'tpep_pickup_datetime', 'timestamp', count(*), count(*) - count(tpep_pickup_datetime), 0 FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'tpep_dropoff_datetime', 'timestamp', count(*), count(*) - count(tpep_dropoff_datetime), 0 FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'passenger_count', 'int', count(*), count(*) - count(passenger_count), count_if(passenger_count = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'trip_distance', 'double', count(*), count(*) - count(trip_distance), count_if(trip_distance = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'RatecodeID', 'int', count(*), count(*) - count(RatecodeID), count_if(RatecodeID = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'store_and_fwd_flag', 'string', count(*), count(*) - count(store_and_fwd_flag), 0 FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'PULocationID', 'int', count(*), count(*) - count(PULocationID), count_if(PULocationID = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'DOLocationID', 'int', count(*), count(*) - count(DOLocationID), count_if(DOLocationID = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'payment_type', 'int', count(*), count(*) - count(payment_type), count_if(payment_type = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'fare_amount', 'double', count(*), count(*) - count(fare_amount), count_if(fare_amount = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'extra', 'double', count(*), count(*) - count(extra), count_if(extra = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'mta_tax', 'double', count(*), count(*) - count(mta_tax), count_if(mta_tax = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'tip_amount', 'double', count(*), count(*) - count(tip_amount), count_if(tip_amount = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'tolls_amount', 'double', count(*), count(*) - count(tolls_amount), count_if(tolls_amount = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'improvement_surcharge', 'double', count(*), count(*) - count(improvement_surcharge), count_if(improvement_surcharge = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'total_amount', 'double', count(*), count(*) - count(total_amount), count_if(total_amount = 0) FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'congestion_surcharge', 'double', count(*), count(*) - count(congestion_surcharge), count_if(congestion_surcharge = 0) FROM stages GROUP BY stage
)
SELECT stage, "column", data_type, CAST(row_count AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count,
       CAST(zero_count AS BIGINT) AS zero_count FROM cols
