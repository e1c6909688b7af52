WITH u AS (SELECT update_id, key_value AS employee_id, issued_at,
                  CASE WHEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]{1,2})?') AND abs(TRY_CAST(new_value AS DECIMAL(20,2))) < 100000000
                       THEN CAST(TRY_CAST(new_value AS DECIMAL(20,2)) AS DECIMAL(10,2)) END AS new_salary, new_value
           FROM row_updates WHERE table_name = 'employees' AND lower(column_name) = 'monthly_salary'),
e AS (SELECT employee_id,
             CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') AND abs(TRY_CAST(monthly_salary AS DECIMAL(20,2))) < 100000000
                  THEN CAST(TRY_CAST(monthly_salary AS DECIMAL(20,2)) AS DECIMAL(10,2)) END AS salary
      FROM employees)
SELECT update_id, employee_id,
       CASE WHEN row_number() OVER w = 1 THEN salary ELSE lag(new_salary) OVER w END AS old_salary, new_salary,
       issued_at AS valid_from, lead(issued_at) OVER w AS valid_until
FROM u JOIN e USING (employee_id) WHERE new_value IS NULL OR new_salary > 0
WINDOW w AS (PARTITION BY employee_id ORDER BY issued_at, update_id)
