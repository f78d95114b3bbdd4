WITH totals AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_day, zone AS pickup_zone,
           sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
    FROM yellow_trips JOIN zones ON pulocationid = locationid
    WHERE tpep_pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT pickup_day,
       row_number() OVER (PARTITION BY pickup_day
                          ORDER BY total_revenue DESC, pickup_zone NULLS LAST)::INT AS rank,
       pickup_zone, total_revenue
FROM totals
QUALIFY rank <= 5
