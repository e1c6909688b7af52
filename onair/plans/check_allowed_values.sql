SELECT employee_id, 'marital_status' AS column_name, marital_status AS value FROM employees WHERE marital_status IS NOT NULL AND strip_accents(lower(nfc_normalize(marital_status))) NOT IN ('s', 'm')
UNION ALL
SELECT employee_id, 'gender' AS column_name, gender AS value FROM employees WHERE gender IS NOT NULL AND strip_accents(lower(nfc_normalize(gender))) NOT IN ('f', 'm')
