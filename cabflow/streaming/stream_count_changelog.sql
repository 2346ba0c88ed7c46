-- uses: rides_json_objects
SELECT key, "partition", "offset",
       row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") AS count
FROM rides_json_objects WHERE key IS NOT NULL
