SELECT brand, count(*) AS products, count(price) AS priced, min(price)::DOUBLE AS min_price,
       max(price)::DOUBLE AS max_price, avg(price)::DOUBLE AS avg_price
FROM (${brand_prices})
GROUP BY brand
