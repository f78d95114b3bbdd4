SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS reversals,
       charges + reversals - count(DISTINCT nullif(total_amount, 0)) AS resent,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS net_amount,
       CASE WHEN charges = 0 THEN 'no_charge'
            WHEN sum(DISTINCT total_amount::DECIMAL(18, 2)) = 0 THEN 'settled'
            WHEN sum(DISTINCT total_amount::DECIMAL(18, 2)) > 0 THEN 'partly_refunded'
            ELSE 'overrefunded' END AS status
FROM yellow_trips
GROUP BY 1, 2, 3, 4, 5
HAVING reversals > 0
