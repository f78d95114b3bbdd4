SELECT pickup_loc, dropoff_loc, count(*) AS trips,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (${trip_routes})
GROUP BY 1, 2
