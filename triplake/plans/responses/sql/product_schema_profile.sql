WITH products AS (${products}),
members AS (
    SELECT unnest(json_keys(product)) AS field, unnest(json_type(product, '$.*')) AS found
    FROM products
)
SELECT field,
       CASE WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN found = 'VARCHAR' THEN 'string' ELSE lower(found) END AS json_type,
       count(*) AS products,
       count(*) / (SELECT count(*) FROM products) AS share
FROM members
GROUP BY 1, 2
