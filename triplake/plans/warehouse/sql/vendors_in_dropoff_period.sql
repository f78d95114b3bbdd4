SELECT unnest(['regular', 'clustered']) AS layout, vendorid
FROM (SELECT DISTINCT vendorid FROM yellow_trips
      WHERE tpep_dropoff_datetime::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-15')
ORDER BY vendorid NULLS FIRST, layout
