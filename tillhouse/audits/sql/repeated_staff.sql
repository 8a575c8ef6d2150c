WITH people AS (
    SELECT *, (date_of_birth,
               translate(trim(staff_name, ' '), upper(letters), letters),
               translate(trim(email_address, ' '), upper(letters), letters)) AS person
    FROM staff, (SELECT 'abcdefghijklmnopqrstuvwxyz' AS letters)
)
SELECT staff_id, min(staff_id) OVER own AS first_staff_id, count(*) OVER own AS entries,
       staff_name, shop_id, status, salary, staff_id > first_staff_id AS surplus,
       if(status = 'Active' AND staff_id > min(staff_id) FILTER (status = 'Active') OVER own,
          salary, 0)::DECIMAL(12, 2) AS surplus_salary
FROM people
WINDOW own AS (PARTITION BY person)
QUALIFY entries > 1
