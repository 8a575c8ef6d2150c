SELECT
    customer_id, customer_name, customer_postal, customer_email, customer_phone, birth_date,
    floor((
        date_diff('month', birth_date, as_of)
        - (day(as_of) < day(birth_date)
           AND NOT (as_of = last_day(as_of) AND birth_date = last_day(birth_date)))::INTEGER
    ) / 12)::BIGINT AS age,
    customer_gender, membership_type, status
FROM (SELECT *, DATE '2026-02-28' AS as_of FROM customers)
