WITH dated AS (
    SELECT *, sales_date::DATE AS sold_on
    FROM sale_lines JOIN customers USING (customer_id)
    WHERE sales_date IS NOT NULL
),
aged AS (
    SELECT *, floor((
        date_diff('month', birth_date, sold_on)
        - (day(sold_on) < day(birth_date)
           AND NOT (sold_on = last_day(sold_on) AND birth_date = last_day(birth_date)))::INTEGER
    ) / 12) AS years
    FROM dated
)
SELECT membership_type, customer_gender,
       CASE WHEN sold_on >= birth_date THEN floor(years / 10) * 10 END::INTEGER AS age_band,
       count(DISTINCT customer_id) AS customer_count, sum(amount)::DOUBLE AS revenue,
       sum(amount)::DOUBLE / count(DISTINCT customer_id) AS revenue_per_customer
FROM aged
GROUP BY ALL
