WITH variant_rows AS (
    SELECT *, count(*) AS copies FROM products GROUP BY ALL
)
SELECT * EXCLUDE (copies),
       (sum(copies) OVER code)::BIGINT AS input_rows, count(*) OVER code AS variants
FROM variant_rows
WINDOW code AS (PARTITION BY product_code)
QUALIFY row_number() OVER (
    PARTITION BY product_code
    ORDER BY copies DESC, product_name DESC, product_description DESC, product_category DESC,
             product_price DESC, product_colour DESC, product_quantity DESC
) = 1
