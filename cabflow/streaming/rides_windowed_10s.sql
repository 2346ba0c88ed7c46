-- Keyed ride records with their 10-second window and partition stream time.
WITH r AS (
  SELECT "partition", "offset", key, timezone('UTC', "timestamp") AS ts
  FROM ride_messages WHERE topic = 'rides' AND key IS NOT NULL AND value IS NOT NULL
), s AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
         timezone('UTC', to_timestamp(CAST(floor(epoch(ts) / 10) * 10 AS BIGINT))) AS window_start
  FROM r
)
SELECT *, window_start + INTERVAL 10 SECOND AS window_end,
       coalesce(window_start + INTERVAL 15 SECOND <= stream_time, false) AS is_late
FROM s
