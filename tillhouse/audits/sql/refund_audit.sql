WITH purchases AS (
    SELECT customer_id AS buyer, product_code AS code, sales_date AS purchased_at,
           sum(quantity)::BIGINT AS units_purchased
    FROM shop_sales
    WHERE quantity > 0
    GROUP BY ALL
),
traced AS (
    SELECT refund.*, purchased_at, units_purchased
    FROM shop_sales AS refund
    LEFT JOIN purchases
        ON buyer = customer_id AND code = product_code AND purchased_at <= sales_date
    WHERE quantity < 0
    QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY purchased_at DESC) = 1
)
SELECT *,
       CASE WHEN customer_id IS NULL OR product_code IS NULL OR sales_date IS NULL
            THEN 'untraceable'
            WHEN purchased_at IS NULL THEN 'no_purchase'
            WHEN units_purchased + sum(quantity) OVER so_far < 0 THEN 'exceeds_purchase'
            ELSE 'matched' END AS finding
FROM traced
WINDOW so_far AS (
    PARTITION BY customer_id, product_code, purchased_at ORDER BY sales_date, sales_id
)
