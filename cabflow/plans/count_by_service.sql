-- uses: trips_union_common
SELECT service_type, count(*) AS trips FROM trips_union_common GROUP BY 1
