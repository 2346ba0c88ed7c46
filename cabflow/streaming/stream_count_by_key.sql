-- uses: rides_csv_values
SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS vendor_id,
       count(*) AS count
FROM rides_csv_values GROUP BY 1
