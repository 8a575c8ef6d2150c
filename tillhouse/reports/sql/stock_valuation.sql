SELECT product_code, product_name, product_description, product_category,
       round(product_price)::DOUBLE AS price, product_colour, product_quantity,
       round(product_price::DECIMAL(24, 2) * product_quantity)::DOUBLE AS revenue
FROM products
