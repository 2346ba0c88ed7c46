SELECT DISTINCT Affiliated_base_number FROM fhv_trips
WHERE CAST(timezone('UTC', pickup_datetime) AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
