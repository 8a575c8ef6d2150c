WITH staged AS (
    SELECT product_code,
           last(product_name ORDER BY batch_no, line_id) AS product_name,
           first(product_description ORDER BY batch_no, line_id) AS product_description,
           first(product_category ORDER BY batch_no, line_id) AS product_category,
           last(product_price ORDER BY batch_no, line_id) AS product_price,
           first(product_colour ORDER BY batch_no, line_id) AS product_colour,
           sum(product_quantity) AS product_quantity
    FROM new_products
    GROUP BY product_code
)
SELECT product_code,
       coalesce(s.product_name, p.product_name) AS product_name,
       coalesce(p.product_description, s.product_description) AS product_description,
       coalesce(p.product_category, s.product_category) AS product_category,
       coalesce(s.product_price, p.product_price) AS product_price,
       coalesce(p.product_colour, s.product_colour) AS product_colour,
       (coalesce(p.product_quantity, 0) + coalesce(s.product_quantity, 0))::BIGINT
           AS product_quantity
FROM products AS p FULL JOIN staged AS s USING (product_code)
