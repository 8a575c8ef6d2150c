SELECT ['both', 'category', 'colour', 'total'][grouping(product_category, product_colour) + 1]
           AS level,
       product_category, product_colour,
       count(DISTINCT product_code) AS product_count,
       sum(product_quantity)::BIGINT AS units,
       sum(product_price::DECIMAL(24, 2) * product_quantity)::DOUBLE AS stock_value
FROM products
GROUP BY CUBE (product_category, product_colour)
