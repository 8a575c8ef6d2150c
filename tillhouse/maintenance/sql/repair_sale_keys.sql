WITH spellings (kind, spelling, known) AS (
    SELECT 'product', product_code, true FROM products
    UNION SELECT 'shop', shop_id, true FROM shops
    UNION SELECT 'product', product_code, false FROM shop_sales
    UNION SELECT 'shop', shop_id, false FROM shop_sales
),
corrections AS (
    SELECT DISTINCT kind, spelling, min(spelling) FILTER (known) OVER alike AS meant
    FROM spellings
    WINDOW alike AS (
        PARTITION BY kind, translate(trim(spelling, ' '),
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    )
    QUALIFY count(*) FILTER (known) OVER alike = 1
)
SELECT shop_sales.* REPLACE (
    coalesce(code.meant, product_code) AS product_code, coalesce(shop.meant, shop_id) AS shop_id
)
FROM shop_sales
LEFT JOIN corrections AS code ON code.kind = 'product' AND code.spelling = product_code
LEFT JOIN corrections AS shop ON shop.kind = 'shop' AND shop.spelling = shop_id
