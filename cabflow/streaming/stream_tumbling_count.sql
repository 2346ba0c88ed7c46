-- uses: rides_windowed_10s
SELECT key, window_start, window_end, count(*) AS count FROM rides_windowed_10s WHERE NOT is_late GROUP BY 1, 2, 3
