SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'album_name' AS column_name, 'not_null' AS rule FROM albums WHERE album_name IS NULL
UNION ALL
SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'album_name' AS column_name, 'type_fit' AS rule FROM albums WHERE (length(rtrim(album_name, ' ')) > 50)
UNION ALL
SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'total_duration' AS column_name, 'type_fit' AS rule FROM albums WHERE total_duration IS NOT NULL AND (CASE WHEN regexp_full_match(total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(total_duration, 7, 2) AS INTEGER) END) IS NULL
UNION ALL
SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'album_id' AS column_name, 'primary_key' AS rule FROM albums WHERE album_id IN (SELECT album_id FROM albums GROUP BY album_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_id' AS column_name, 'foreign_key' AS rule FROM albums WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
UNION ALL
SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'release_date' AS column_name, 'date_range' AS rule FROM albums WHERE NOT (release_date > DATE '1950-01-01' AND release_date < DATE '2023-08-10')
UNION ALL
SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'total_duration' AS column_name, 'time_range' AS rule FROM albums WHERE NOT ((CASE WHEN regexp_full_match(total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(total_duration, 7, 2) AS INTEGER) END) > 600 AND (CASE WHEN regexp_full_match(total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(total_duration, 7, 2) AS INTEGER) END) < 7200)
UNION ALL
SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'num_of_songs' AS column_name, 'numeric_range' AS rule FROM albums WHERE NOT (num_of_songs BETWEEN 2 AND 20)
