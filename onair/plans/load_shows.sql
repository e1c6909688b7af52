SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_name' AS column_name, 'not_null' AS rule FROM shows WHERE show_name IS NULL
UNION ALL
SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_name' AS column_name, 'type_fit' AS rule FROM shows WHERE (length(rtrim(show_name, ' ')) > 50)
UNION ALL
SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'start_hour' AS column_name, 'type_fit' AS rule FROM shows WHERE start_hour IS NOT NULL AND (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) IS NULL
UNION ALL
SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'end_hour' AS column_name, 'type_fit' AS rule FROM shows WHERE end_hour IS NOT NULL AND (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) IS NULL
UNION ALL
SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name, 'primary_key' AS rule FROM shows WHERE show_id IN (SELECT show_id FROM shows GROUP BY show_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'start_hour' AS column_name, 'time_range' AS rule FROM shows WHERE NOT ((CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) > 0 AND (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) < 86399)
UNION ALL
SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'end_hour' AS column_name, 'time_range' AS rule FROM shows WHERE NOT ((CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) > 0 AND (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) < 86399)
UNION ALL
SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'show_hours' AS rule FROM shows WHERE (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) >= (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END)
