SELECT 'albums' AS table_name, CAST(album_id AS BIGINT) AS row_key, 'num_of_songs' AS column_name, CAST(num_of_songs AS DECIMAL(20,2)) AS value FROM albums WHERE NOT (num_of_songs BETWEEN 2 AND 20)
UNION ALL
SELECT 'show_presenter' AS table_name, CAST(show_presenter_id AS BIGINT) AS row_key, 'week_day' AS column_name, CAST(week_day AS DECIMAL(20,2)) AS value FROM show_presenter WHERE NOT (week_day BETWEEN 1 AND 7)
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, 'monthly_salary' AS column_name, CAST((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) AS DECIMAL(20,2)) AS value FROM employees WHERE (CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) <= 0
UNION ALL
SELECT 'dailysongs' AS table_name, CAST(daily_song_id AS BIGINT) AS row_key, 'num_of_listeners' AS column_name, CAST(num_of_listeners AS DECIMAL(20,2)) AS value FROM dailysongs WHERE num_of_listeners <= 0
