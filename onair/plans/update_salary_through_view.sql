WITH u AS (SELECT * FROM row_updates WHERE table_name = 'employees' AND lower(column_name) = 'monthly_salary'
           AND (new_value IS NULL OR (CASE WHEN abs((CASE WHEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(new_value AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(new_value AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) > 0)),
last AS (SELECT key_value, new_value AS v FROM (SELECT *, row_number() OVER (PARTITION BY key_value ORDER BY issued_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1)
SELECT e.employee_id, e.first_name, e.last_name,
       CASE WHEN l.key_value IS NOT NULL THEN (CASE WHEN abs((CASE WHEN regexp_full_match(l.v, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(l.v AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(l.v, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(l.v AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) ELSE (CASE WHEN abs((CASE WHEN regexp_full_match(e.monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(e.monthly_salary AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(e.monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(e.monthly_salary AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) END AS monthly_salary
FROM employees e LEFT JOIN last l ON e.employee_id = l.key_value
ORDER BY monthly_salary DESC NULLS LAST, employee_id
