-- uses: rides_json_objects
WITH k AS (
  SELECT json_extract_string(value, '$.PULocationID') AS t FROM rides_json_objects
)
SELECT CAST(TRY_CAST(t AS BIGINT) AS VARCHAR) AS key, count(*) AS count
FROM k WHERE regexp_full_match(t, '[+-]?[0-9]+') GROUP BY 1
