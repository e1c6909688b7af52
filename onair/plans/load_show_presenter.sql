SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name, 'not_null' AS rule FROM show_presenter WHERE show_id IS NULL
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name, 'not_null' AS rule FROM show_presenter WHERE presenter_id IS NULL
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_presenter_id' AS column_name, 'primary_key' AS rule FROM show_presenter WHERE show_presenter_id IN (SELECT show_presenter_id FROM show_presenter GROUP BY show_presenter_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name, 'foreign_key' AS rule FROM show_presenter WHERE show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name, 'foreign_key' AS rule FROM show_presenter WHERE presenter_id IS NOT NULL AND presenter_id NOT IN (SELECT presenter_id FROM presenters WHERE presenter_id IS NOT NULL)
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'week_day' AS column_name, 'numeric_range' AS rule FROM show_presenter WHERE NOT (week_day BETWEEN 1 AND 7)
