WITH totals AS (
    SELECT brand, (sum(price) * 10000000000)::HUGEINT AS units,
           count(price)::HUGEINT * 100000000 AS units_per_cent
    FROM (${brand_prices})
    GROUP BY brand
)
SELECT brand,
       sign(units) * ((2 * abs(units) + units_per_cent) // (2 * units_per_cent)) / 100 AS avg_price
FROM totals
ORDER BY avg_price DESC NULLS LAST, brand NULLS FIRST
