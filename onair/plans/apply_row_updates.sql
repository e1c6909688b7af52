WITH u AS (SELECT *, lower(column_name) AS col FROM row_updates)
SELECT update_id, CASE
    WHEN table_name NOT IN ('artists', 'employees') THEN 'unknown_table'
    WHEN NOT ((table_name = 'artists' AND col IN ('artist_id', 'artist_name', 'country', 'is_band', 'favorit_artist'))
           OR (table_name = 'employees' AND col IN ('employee_id', 'first_name', 'last_name', 'job_title', 'birth_date', 'marital_status', 'gender', 'hiredate', 'monthly_salary'))) THEN 'unknown_column'
    WHEN col IN ('artist_id', 'employee_id') THEN 'key_column'
    WHEN NOT ((table_name = 'artists' AND key_value IN (SELECT artist_id FROM artists))
           OR (table_name = 'employees' AND key_value IN (SELECT employee_id FROM employees))) THEN 'no_row'
    WHEN new_value IS NOT NULL AND coalesce(CASE WHEN col = 'artist_name' THEN ((length(rtrim(new_value, ' ')) > 50)) WHEN col = 'country' THEN ((length(rtrim(new_value, ' ')) > 50)) WHEN col = 'is_band' THEN (new_value NOT IN ('0', '1')) WHEN col = 'favorit_artist' THEN (NOT regexp_full_match(new_value, '-?[0-9]+') OR TRY_CAST(new_value AS BIGINT) IS NULL) WHEN col = 'first_name' THEN ((length(rtrim(new_value, ' ')) > 50)) WHEN col = 'last_name' THEN ((length(rtrim(new_value, ' ')) > 50)) WHEN col = 'job_title' THEN ((length(rtrim(new_value, ' ')) > 50)) WHEN col = 'birth_date' THEN (NOT regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(new_value AS DATE) IS NULL) WHEN col = 'marital_status' THEN ((length(rtrim(new_value, ' ')) > 1)) WHEN col = 'gender' THEN ((length(rtrim(new_value, ' ')) > 1)) WHEN col = 'hiredate' THEN (NOT regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(new_value AS DATE) IS NULL) WHEN col = 'monthly_salary' THEN ((CASE WHEN abs((CASE WHEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(new_value AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(new_value AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) IS NULL) ELSE false END, false) THEN 'type_fit'
    WHEN new_value IS NULL AND col IN ('artist_name', 'first_name') THEN 'not_null'
    WHEN col = 'favorit_artist' AND new_value IS NOT NULL
         AND TRY_CAST(new_value AS BIGINT) NOT IN (SELECT artist_id FROM artists) THEN 'foreign_key'
    WHEN col = 'monthly_salary' AND (CASE WHEN abs((CASE WHEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(new_value AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(new_value AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) <= 0 THEN 'numeric_range'
    WHEN col = 'marital_status' AND strip_accents(lower(nfc_normalize(new_value))) NOT IN ('s', 'm') THEN 'allowed_values'
    WHEN col = 'gender' AND strip_accents(lower(nfc_normalize(new_value))) NOT IN ('f', 'm') THEN 'allowed_values'
    ELSE 'applied' END AS status
FROM u
