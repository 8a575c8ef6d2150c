-- Each line of the customer feed in its target's types, and whether any value is faulty.
SELECT
    *,
    customer_name IS NULL OR customer_postal IS NULL OR customer_email IS NULL
        OR customer_phone IS NULL OR birth_date IS NULL OR customer_gender IS NULL
        OR membership_type IS NULL OR status IS NULL AS faulty
FROM (
    SELECT
        line_id,
        batch_id,
        customer_name,
        CASE WHEN length(rtrim(customer_postal, ' ')) <= 15
             THEN left(customer_postal, 15) END AS customer_postal,
        customer_email,
        CASE WHEN regexp_full_match(trim(customer_phone, ' '), '[+-]?\d+')
             THEN try_cast(trim(customer_phone) AS BIGINT) END AS customer_phone,
        CASE WHEN regexp_full_match(trim(birth_date, ' '), '\d{4}-\d\d-\d\d')
             THEN try_cast(trim(birth_date) AS DATE) END AS birth_date,
        customer_gender,
        membership_type,
        status
    FROM customer_feed
)
