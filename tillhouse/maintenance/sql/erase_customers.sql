WITH alphabet AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS letters),
accounts AS (
    SELECT *, translate(trim(customer_email, ' '), upper(letters), letters) AS email
    FROM customers, alphabet
),
lines AS (
    SELECT translate(trim(customer_email, ' '), upper(letters), letters) AS email
    FROM customer_feed, alphabet
    WHERE email != '' AND email NOT IN (SELECT email FROM accounts WHERE status != 'Closed')
)
SELECT customer_id,
       (SELECT count(*) FROM shop_sales WHERE customer_id = erased.customer_id) AS sales_unlinked,
       (SELECT count(*) FROM sales_feed WHERE customer_id = erased.customer_id)
           AS fed_sales_unlinked,
       (SELECT count(*) FROM lines WHERE email = erased.email) AS feed_lines_deleted
FROM accounts AS erased
WHERE status = 'Closed'
