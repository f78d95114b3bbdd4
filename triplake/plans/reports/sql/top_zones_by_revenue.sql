SELECT zone AS pickup_zone, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM green_trips JOIN zones ON pulocationid = locationid
WHERE lpep_pickup_datetime::DATE = DATE '2025-11-18'
GROUP BY zone
ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST
LIMIT 5
