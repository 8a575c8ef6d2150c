WITH prices AS (
    SELECT product_code, staged_at, arg_max(product_price, line_id) AS product_price
    FROM new_products
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM prices
    QUALIFY product_price IS DISTINCT FROM
            lag(product_price) OVER (PARTITION BY product_code ORDER BY staged_at)
)
SELECT product_code, (row_number() OVER code)::INTEGER AS version, product_price,
       staged_at AS valid_from, lead(staged_at) OVER code AS valid_to
FROM changes
WINDOW code AS (PARTITION BY product_code ORDER BY staged_at)
