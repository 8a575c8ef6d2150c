-- Each line of the product feed in its target's types, and whether any value is faulty.
SELECT
    *,
    product_code IS NULL OR product_name IS NULL OR product_description IS NULL
        OR product_category IS NULL OR product_price IS NULL OR product_colour IS NULL
        OR product_quantity IS NULL AS faulty
FROM (
    SELECT
        line_id,
        batch_id,
        product_code,
        product_name,
        product_description,
        product_category,
        CASE WHEN regexp_full_match(trim(product_price, ' '), '[+-]?\d+(\.\d+)?')
             THEN try_cast(trim(product_price) AS DECIMAL(12, 2)) END AS product_price,
        product_colour,
        CASE WHEN regexp_full_match(trim(product_quantity, ' '), '[+-]?\d+')
             THEN try_cast(trim(product_quantity) AS INTEGER) END AS product_quantity
    FROM product_feed
)
