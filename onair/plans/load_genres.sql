SELECT CAST(genre_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'genre_name' AS column_name, 'not_null' AS rule FROM genres WHERE genre_name IS NULL
UNION ALL
SELECT CAST(genre_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'genre_name' AS column_name, 'type_fit' AS rule FROM genres WHERE (length(rtrim(genre_name, ' ')) > 50)
UNION ALL
SELECT CAST(genre_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'genre_id' AS column_name, 'primary_key' AS rule FROM genres WHERE genre_id IN (SELECT genre_id FROM genres GROUP BY genre_id HAVING count(*) > 1)
