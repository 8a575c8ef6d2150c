-- Each line of the staff feed in its target's types, and whether any value is faulty.
SELECT
    *,
    shop_id IS NULL OR staff_name IS NULL OR email_address IS NULL OR gender IS NULL
        OR date_of_birth IS NULL OR date_of_joining IS NULL OR job_title IS NULL
        OR salary IS NULL OR status IS NULL AS faulty
FROM (
    SELECT
        line_id,
        batch_id,
        CASE WHEN length(rtrim(shop_id, ' ')) <= 20
             THEN left(shop_id, 20) END AS shop_id,
        staff_name,
        email_address,
        gender,
        CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '\d{4}-\d\d-\d\d')
             THEN try_cast(trim(date_of_birth) AS DATE) END AS date_of_birth,
        CASE WHEN regexp_full_match(trim(date_of_joining, ' '), '\d{4}-\d\d-\d\d')
             THEN try_cast(trim(date_of_joining) AS DATE) END AS date_of_joining,
        job_title,
        CASE WHEN regexp_full_match(trim(salary, ' '), '[+-]?\d+(\.\d+)?')
             THEN try_cast(trim(salary) AS DECIMAL(12, 2)) END AS salary,
        status
    FROM staff_feed
)
