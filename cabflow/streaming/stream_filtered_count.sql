-- uses: rides_json_objects
SELECT json_extract_string(value, '$.payment_type') AS payment_type, count(*) AS count
FROM rides_json_objects WHERE json_extract_string(value, '$.payment_type') IN ('1', '2') GROUP BY 1
