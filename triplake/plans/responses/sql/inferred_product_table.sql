-- An object in a text column has its keys in sorted order.
WITH texts AS (
    SELECT product, list_transform(
        json_extract(product, ['id', 'title', 'category', 'price', 'stock', 'brand',
                               '$.dimensions.width', '$.dimensions.height', '$.accessory.brand',
                               '$.accessory.price']),
        lambda value: CASE WHEN json_type(value) = 'OBJECT' THEN
            '{' || array_to_string(list_transform(list_sort(json_keys(value)),
                lambda key: to_json(key) || ':' || json_extract(value, key)), ',') || '}'
            ELSE value ->> '$' END) AS field
    FROM (${products})
)
SELECT try_cast(regexp_extract(field[1], '^-?\d+$') AS BIGINT) AS id,
       field[2] AS title,
       field[3] AS category,
       try_cast(regexp_extract(field[4], '^-?\d[\d.eE+-]*$') AS DOUBLE) AS price,
       try_cast(regexp_extract(field[5], '^-?\d+$') AS BIGINT) AS stock,
       CASE WHEN json_type(product, 'tags') = 'ARRAY' THEN product ->> '$.tags[*]' END AS tags,
       field[6] AS brand,
       try_cast(regexp_extract(field[7], '^-?\d[\d.eE+-]*$') AS DOUBLE) AS width,
       try_cast(regexp_extract(field[8], '^-?\d[\d.eE+-]*$') AS DOUBLE) AS height,
       field[9] AS accessory_brand,
       try_cast(regexp_extract(field[10], '^-?\d[\d.eE+-]*$') AS DOUBLE) AS accessory_price
FROM texts
