WITH winners AS (
    SELECT product_code AS code, product_description AS edited
    FROM product_edits
    WHERE product_description IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT products.* REPLACE (coalesce(edited, product_description) AS product_description)
FROM products LEFT JOIN winners ON code = product_code
