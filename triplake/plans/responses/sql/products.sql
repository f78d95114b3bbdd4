-- Each object in the top-level products array of a body that is whole JSON.
WITH pages AS (
    SELECT page_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.products[*]') END AS items
    FROM product_pages
)
SELECT *
FROM (SELECT page_id, (generate_subscripts(items, 1) - 1)::INT AS item_index,
             unnest(items) AS product
      FROM pages)
WHERE json_type(product) = 'OBJECT'
