-- uses: rides_csv_values
WITH p AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS vendor_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS pickup
  FROM rides_csv_values
), w AS (
  SELECT vendor_id, to_timestamp(CAST(floor(epoch(pickup) / 300) * 300 AS BIGINT) - d) AS s
  FROM p, (VALUES (0), (300)) AS o(d)
  WHERE pickup IS NOT NULL
)
SELECT timezone('UTC', s) AS window_start, timezone('UTC', s) + INTERVAL 10 MINUTE AS window_end, vendor_id, count(*) AS count
FROM w GROUP BY 1, 2, 3
