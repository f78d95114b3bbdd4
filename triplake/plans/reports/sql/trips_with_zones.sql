SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM yellow_trips AS t
JOIN zones AS p ON t.pulocationid = p.locationid
JOIN zones AS d ON t.dolocationid = d.locationid
