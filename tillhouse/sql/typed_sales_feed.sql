-- Each line of the sales feed in its target's types, and whether any value is faulty.
SELECT
    * EXCLUDE (sent),
    (sales_date IS NULL AND sent.sales_date IS NOT NULL)
        OR (quantity IS NULL AND sent.quantity IS NOT NULL)
        OR (shop_id IS NULL AND sent.shop_id IS NOT NULL) AS faulty
FROM (
    SELECT
        line_id,
        batch_id,
        CASE WHEN regexp_full_match(trim(sales_date, ' '),
                                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
             THEN try_cast(trim(sales_date) AS TIMESTAMP) END AS sales_date,
        product_code,
        CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+')
             THEN try_cast(trim(quantity) AS INTEGER) END AS quantity,
        customer_id,
        staff_id,
        CASE WHEN length(rtrim(shop_id, ' ')) <= 20
             THEN left(shop_id, 20) END AS shop_id,
        sales_feed AS sent
    FROM sales_feed
)
