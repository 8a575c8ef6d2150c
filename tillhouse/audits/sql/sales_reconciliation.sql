WITH listed AS (
    SELECT product_code, count(*) AS listings, sum(product_price) AS price
    FROM products
    GROUP BY ALL
),
branches AS (
    SELECT shop_id, count(*) AS entries FROM shops GROUP BY ALL
),
matched AS (
    SELECT *, customer_id IN (SELECT customer_id FROM customers) IS TRUE AS has_customer,
           staff_id IN (SELECT staff_id FROM staff) IS TRUE AS has_staff
    FROM shop_sales LEFT JOIN listed USING (product_code) LEFT JOIN branches USING (shop_id)
)
SELECT coalesce(strftime(sales_date, '%Y-%m'), 'undated') AS sale_month,
       CASE WHEN listings IS NULL THEN 'no_product' WHEN NOT has_customer THEN 'no_customer'
            WHEN NOT has_staff THEN 'no_staff' WHEN entries IS NULL THEN 'no_shop'
            WHEN listings * entries > 1 THEN 'multiplied' ELSE 'ok' END AS reason,
       count(*) AS sale_count,
       coalesce(sum(quantity * price) FILTER (has_customer), 0)::DOUBLE AS monthly_amount,
       coalesce(sum(quantity * price * entries) FILTER (has_customer AND has_staff), 0)::DOUBLE
           AS detail_amount
FROM matched
GROUP BY ALL
