-- uses: rides_windowed_10s
SELECT "partition", "offset", key, ts AS "timestamp", window_end FROM rides_windowed_10s WHERE is_late
