SELECT page_id, item_index,
       CASE WHEN json_exists(product, '$.title') THEN product ->> '$.title' ELSE 'N/A' END AS title,
       CASE WHEN json_exists(product, '$.brand') THEN product ->> '$.brand' ELSE 'N/A' END AS brand,
       CASE WHEN json_exists(product, '$.price') THEN product ->> '$.price' ELSE 'N/A' END AS price
FROM (${products})
