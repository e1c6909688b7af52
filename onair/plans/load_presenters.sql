SELECT CAST(presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'description' AS column_name, 'type_fit' AS rule FROM presenters WHERE (length(rtrim(description, ' ')) > 200)
UNION ALL
SELECT CAST(presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name, 'primary_key' AS rule FROM presenters WHERE presenter_id IN (SELECT presenter_id FROM presenters GROUP BY presenter_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name, 'foreign_key' AS rule FROM presenters WHERE presenter_id IS NOT NULL AND presenter_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
