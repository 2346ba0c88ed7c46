-- uses: rides_json_objects
WITH r AS (
  SELECT "partition", "offset", ts, json_extract_string(value, '$.VendorID') AS v
  FROM rides_json_objects WHERE json_exists(value, '$.VendorID')
), s AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
         timezone('UTC', to_timestamp(CAST(floor(epoch(ts) / 60) * 60 AS BIGINT))) AS window_start
  FROM r
)
SELECT CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS VendorID,
       window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS count
FROM s WHERE NOT coalesce(window_start + INTERVAL 3660 SECOND <= stream_time, false)
GROUP BY 1, 2, 3
