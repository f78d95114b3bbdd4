SELECT p.zone AS pickup_zone, d.zone AS dropoff_zone, tip_amount AS tip
FROM green_trips AS t
JOIN zones AS p ON t.pulocationid = p.locationid
JOIN zones AS d ON t.dolocationid = d.locationid
WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11' AND p.zone = 'East Larkmoor North'
ORDER BY tip DESC NULLS LAST, dropoff_zone NULLS LAST
LIMIT 10
