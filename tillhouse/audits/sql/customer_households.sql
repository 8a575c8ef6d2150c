WITH RECURSIVE contacts AS (
    SELECT customer_id, 'phone ' || customer_phone AS contact
    FROM customers
    WHERE customer_phone != 0
    UNION ALL
    SELECT customer_id,
           'email ' || translate(trim(customer_email, ' '),
                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM customers
    WHERE trim(customer_email, ' ') != ''
),
reached AS (
    SELECT customer_id, customer_id AS kin FROM customers
    UNION
    SELECT reached.customer_id, other.customer_id
    FROM reached
    JOIN contacts AS own ON own.customer_id = kin
    JOIN contacts AS other ON other.contact = own.contact
)
SELECT customer_id, min(kin) AS household_id, count(*) AS household_size
FROM reached
GROUP BY ALL
