-- uses: rides_csv_values
SELECT DISTINCT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS vendor_id
FROM rides_csv_values
