WITH served AS (
    SELECT staff_id, job_title, salary,
           (DATE '2026-02-28' - date_of_joining)::INTEGER AS service_days
    FROM staff
),
centred AS (
    SELECT *, avg(salary::DOUBLE) OVER title AS usual,
           service_days - avg(service_days) OVER title AS extra_days
    FROM served
    WINDOW title AS (PARTITION BY job_title)
),
fit AS (
    SELECT sum(extra_days * (salary - usual)) / nullif(sum(extra_days * extra_days), 0) AS slope
    FROM centred
)
SELECT staff_id, job_title, salary, service_days,
       usual + coalesce(slope, 0) * extra_days AS expected_salary,
       CASE WHEN expected_salary >= 1 THEN salary / expected_salary END AS pay_ratio
FROM (SELECT *, (SELECT slope FROM fit) AS slope FROM centred)
