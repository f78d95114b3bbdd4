SELECT lpep_pickup_datetime::DATE AS pickup_day, pulocationid, zone AS pickup_zone,
       count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM green_trips JOIN zones ON pulocationid = locationid
WHERE lpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
