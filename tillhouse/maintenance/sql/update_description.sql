SELECT * REPLACE (
    CASE WHEN product_code = '10001/01/001' THEN 'Woven bag with long handles'
         ELSE product_description END AS product_description
)
FROM products
