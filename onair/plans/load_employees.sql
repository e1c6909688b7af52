SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'first_name' AS column_name, 'not_null' AS rule FROM employees WHERE first_name IS NULL
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'first_name' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(first_name, ' ')) > 50)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'last_name' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(last_name, ' ')) > 50)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'job_title' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(job_title, ' ')) > 50)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'marital_status' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(marital_status, ' ')) > 1)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'gender' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(gender, ' ')) > 1)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'monthly_salary' AS column_name, 'type_fit' AS rule FROM employees WHERE monthly_salary IS NOT NULL AND (CASE WHEN abs((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) IS NULL
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'employee_id' AS column_name, 'primary_key' AS rule FROM employees WHERE employee_id IN (SELECT employee_id FROM employees GROUP BY employee_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'marital_status' AS column_name, 'allowed_values' AS rule FROM employees WHERE strip_accents(lower(nfc_normalize(marital_status))) NOT IN ('s', 'm')
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'gender' AS column_name, 'allowed_values' AS rule FROM employees WHERE strip_accents(lower(nfc_normalize(gender))) NOT IN ('f', 'm')
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'monthly_salary' AS column_name, 'numeric_range' AS rule FROM employees WHERE (CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) <= 0
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'hire_date' AS rule FROM employees WHERE birth_date >= hiredate
