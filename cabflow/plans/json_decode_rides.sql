WITH r AS (
  SELECT "partition", "offset", value FROM ride_messages
  WHERE topic = 'rides_json' AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
), t AS (
  SELECT "partition", "offset",
    json_extract_string(value, '$.vendor_id') AS vendor_id,
    CASE WHEN json_type(value, '$.tpep_pickup_datetime') = 'ARRAY' THEN json_extract_string(value, '$.tpep_pickup_datetime[0]') ELSE json_extract_string(value, '$.tpep_pickup_datetime') END AS pu,
    CASE WHEN json_type(value, '$.tpep_dropoff_datetime') = 'ARRAY' THEN json_extract_string(value, '$.tpep_dropoff_datetime[0]') ELSE json_extract_string(value, '$.tpep_dropoff_datetime') END AS dof,
    json_extract_string(value, '$.passenger_count') AS passenger_count,
    json_extract_string(value, '$.trip_distance') AS trip_distance,
    json_extract_string(value, '$.rate_code_id') AS rate_code_id,
    json_extract_string(value, '$.store_and_fwd_flag') AS store_and_fwd_flag,
    json_extract_string(value, '$.pu_location_id') AS pu_location_id,
    json_extract_string(value, '$.do_location_id') AS do_location_id,
    json_extract_string(value, '$.payment_type') AS payment_type,
    json_extract_string(value, '$.fare_amount') AS fare_amount,
    json_extract_string(value, '$.extra') AS extra,
    json_extract_string(value, '$.mta_tax') AS mta_tax,
    json_extract_string(value, '$.tip_amount') AS tip_amount,
    json_extract_string(value, '$.tolls_amount') AS tolls_amount,
    json_extract_string(value, '$.improvement_surcharge') AS improvement_surcharge,
    json_extract_string(value, '$.total_amount') AS total_amount,
    json_extract_string(value, '$.congestion_surcharge') AS congestion_surcharge
  FROM r
)
SELECT "partition", "offset",
  CASE WHEN regexp_full_match(vendor_id, '[+-]?[0-9]+') THEN TRY_CAST(vendor_id AS INTEGER) END AS vendor_id,
  CASE WHEN regexp_full_match(pu, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pu, '%Y-%m-%d %H:%M:%S') END AS tpep_pickup_datetime,
  CASE WHEN regexp_full_match(dof, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(dof, '%Y-%m-%d %H:%M:%S') END AS tpep_dropoff_datetime,
  CASE WHEN regexp_full_match(passenger_count, '[+-]?[0-9]+') THEN TRY_CAST(passenger_count AS INTEGER) END AS passenger_count,
  CASE WHEN regexp_full_match(trip_distance, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trip_distance AS DECIMAL(38,9)) END AS trip_distance,
  CASE WHEN regexp_full_match(rate_code_id, '[+-]?[0-9]+') THEN TRY_CAST(rate_code_id AS INTEGER) END AS rate_code_id,
  store_and_fwd_flag,
  CASE WHEN regexp_full_match(pu_location_id, '[+-]?[0-9]+') THEN TRY_CAST(pu_location_id AS INTEGER) END AS pu_location_id,
  CASE WHEN regexp_full_match(do_location_id, '[+-]?[0-9]+') THEN TRY_CAST(do_location_id AS INTEGER) END AS do_location_id,
  CASE WHEN regexp_full_match(payment_type, '[+-]?[0-9]+') THEN TRY_CAST(payment_type AS INTEGER) END AS payment_type,
  CASE WHEN regexp_full_match(fare_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fare_amount AS DECIMAL(38,9)) END AS fare_amount,
  CASE WHEN regexp_full_match(extra, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(extra AS DECIMAL(38,9)) END AS extra,
  CASE WHEN regexp_full_match(mta_tax, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(mta_tax AS DECIMAL(38,9)) END AS mta_tax,
  CASE WHEN regexp_full_match(tip_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tip_amount AS DECIMAL(38,9)) END AS tip_amount,
  CASE WHEN regexp_full_match(tolls_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tolls_amount AS DECIMAL(38,9)) END AS tolls_amount,
  CASE WHEN regexp_full_match(improvement_surcharge, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(improvement_surcharge AS DECIMAL(38,9)) END AS improvement_surcharge,
  CASE WHEN regexp_full_match(total_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(total_amount AS DECIMAL(38,9)) END AS total_amount,
  CASE WHEN regexp_full_match(congestion_surcharge, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(congestion_surcharge AS DECIMAL(38,9)) END AS congestion_surcharge
FROM t
