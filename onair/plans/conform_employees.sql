SELECT employee_id, first_name, last_name, job_title, birth_date, marital_status, gender, hiredate,
       (CASE WHEN abs((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) AS monthly_salary
FROM employees
