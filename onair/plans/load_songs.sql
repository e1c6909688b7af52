SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'song_name' AS column_name, 'not_null' AS rule FROM songs WHERE song_name IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'song_name' AS column_name, 'type_fit' AS rule FROM songs WHERE (length(rtrim(song_name, ' ')) > 50)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'languag' AS column_name, 'type_fit' AS rule FROM songs WHERE (length(rtrim(languag, ' ')) > 50)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'lyrics' AS column_name, 'type_fit' AS rule FROM songs WHERE (length(rtrim(lyrics, ' ')) > 200)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'duration' AS column_name, 'type_fit' AS rule FROM songs WHERE duration IS NOT NULL AND (CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'song_id' AS column_name, 'primary_key' AS rule FROM songs WHERE song_id IN (SELECT song_id FROM songs GROUP BY song_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'album_id' AS column_name, 'foreign_key' AS rule FROM songs WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM albums WHERE album_id IS NOT NULL)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'release_date' AS column_name, 'date_range' AS rule FROM songs WHERE NOT (release_date > DATE '1950-01-01' AND release_date < DATE '2023-08-10')
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'duration' AS column_name, 'time_range' AS rule FROM songs WHERE NOT ((CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) > 60 AND (CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) < 600)
