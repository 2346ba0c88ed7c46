SELECT count(*) AS total_rows, count(DISTINCT Affiliated_base_number) AS distinct_affiliated_bases,
       count_if(PUlocationID IS NULL AND DOlocationID IS NULL) AS both_locations_null
FROM fhv_trips
