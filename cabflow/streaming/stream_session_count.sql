-- uses: rides_json_objects
WITH r AS (
  SELECT "partition", "offset", ts, json_extract_string(value, '$.payment_type') AS payment_type
  FROM rides_json_objects WHERE json_extract_string(value, '$.payment_type') IS NOT NULL
), g AS (
  SELECT *, lag(ts) OVER (PARTITION BY payment_type ORDER BY ts, "partition", "offset") AS prev FROM r
), n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY payment_type ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
)
SELECT payment_type, min(ts) AS session_start, max(ts) AS session_end, count(*) AS count FROM n GROUP BY payment_type, sid
