-- uses: rides_json_objects
WITH t AS (
  SELECT "partition", "offset", key, value, json_extract(value, '$.total_amount') AS amount
  FROM rides_json_objects
)
SELECT "partition", "offset",
       CASE WHEN CAST(amount AS DOUBLE) >= 40.0 THEN 'rides_high' ELSE 'rides_low' END AS out_topic, key, value
FROM t WHERE json_type(amount) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
