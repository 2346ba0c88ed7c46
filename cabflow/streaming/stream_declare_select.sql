-- uses: rides_json_objects
WITH k AS (
  SELECT "partition", "offset", value,
         list_filter(json_keys(value), lambda x: lower(x) = 'vendorid')[1] AS k_vendor,
         list_filter(json_keys(value), lambda x: lower(x) = 'trip_distance')[1] AS k_dist,
         list_filter(json_keys(value), lambda x: lower(x) = 'payment_type')[1] AS k_pay
  FROM rides_json_objects
), t AS (
  SELECT "partition", "offset",
         json_extract_string(value, '$."' || k_vendor || '"') AS vendor,
         json_extract_string(value, '$."' || k_dist || '"') AS dist,
         json_extract_string(value, '$."' || k_pay || '"') AS pay
  FROM k
)
SELECT "partition", "offset", vendor AS VendorId,
       CASE WHEN regexp_full_match(dist, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(dist AS DOUBLE) END AS trip_distance,
       pay AS payment_type
FROM t
