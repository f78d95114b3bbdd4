-- Each product's brand, and its price if that is a JSON number.
SELECT CASE WHEN json_exists(product, '$.brand') THEN product ->> '$.brand' ELSE 'N/A' END AS brand,
       CASE WHEN json_type(product, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (product ->> '$.price')::DECIMAL(28, 10) END AS price
FROM (${products})
