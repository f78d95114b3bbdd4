SELECT feed, strftime(pickup, '%Y-%m') AS pickup_month, locationid AS pulocationid, borough, zone,
       count(*) AS trips, sum(fare_amount)::DOUBLE AS fares, sum(tip_amount)::DOUBLE AS tips,
       sum(total_amount)::DOUBLE AS revenue
FROM (${warehouse_trips}) AS t JOIN zones ON t.pulocationid::BIGINT = locationid
WHERE pickup IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
