SELECT pulocationid, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue, zone AS pickup_zone
FROM green_trips JOIN zones ON pulocationid = locationid
WHERE lpep_pickup_datetime::DATE = DATE '2025-11-18'
GROUP BY pulocationid, zone
ORDER BY 2 DESC NULLS LAST, 1
