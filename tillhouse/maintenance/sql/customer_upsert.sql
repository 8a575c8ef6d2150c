WITH held AS (
    SELECT *, translate(trim(customer_email, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM customers
),
winners AS (
    SELECT *, translate(trim(customer_email, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM typed_customer_feed
    WHERE NOT faulty AND email != ''
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY line_id DESC) = 1
)
SELECT held.* EXCLUDE (email) REPLACE (
    coalesce(winners.customer_postal, held.customer_postal) AS customer_postal,
    coalesce(winners.customer_phone, held.customer_phone) AS customer_phone,
    coalesce(winners.membership_type, held.membership_type) AS membership_type,
    coalesce(winners.status, held.status) AS status
)
FROM held LEFT JOIN winners ON winners.email = held.email
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY line_id),
       * EXCLUDE (line_id, batch_id, faulty, email)
FROM winners
WHERE email NOT IN (SELECT email FROM held)
