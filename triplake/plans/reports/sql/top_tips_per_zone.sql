SELECT pulocationid,
       row_number() OVER (PARTITION BY pulocationid
                          ORDER BY tip_amount DESC, dolocationid)::INT AS rank,
       pickup_zone, dolocationid, dropoff_zone, tip_amount AS tip
FROM (${trips_with_zones})
WHERE tip_amount IS NOT NULL
QUALIFY rank <= 10
