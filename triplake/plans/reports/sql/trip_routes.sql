SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount,
       concat(p.borough, ' | ', p.zone) AS pickup_loc,
       concat(d.borough, ' | ', d.zone) AS dropoff_loc
FROM yellow_trips AS t
JOIN zones AS p ON t.pulocationid = p.locationid
JOIN zones AS d ON t.dolocationid = d.locationid
