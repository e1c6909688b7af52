SELECT 'artists' AS table_name, CAST(artist_id AS BIGINT) AS row_key, 'artist_name' AS column_name, CAST(artist_name AS VARCHAR) AS value FROM artists WHERE artist_name IS NOT NULL AND (length(rtrim(artist_name, ' ')) > 50)
UNION ALL
SELECT 'artists' AS table_name, CAST(artist_id AS BIGINT) AS row_key, 'country' AS column_name, CAST(country AS VARCHAR) AS value FROM artists WHERE country IS NOT NULL AND (length(rtrim(country, ' ')) > 50)
UNION ALL
SELECT 'genres' AS table_name, CAST(genre_id AS BIGINT) AS row_key, 'genre_name' AS column_name, CAST(genre_name AS VARCHAR) AS value FROM genres WHERE genre_name IS NOT NULL AND (length(rtrim(genre_name, ' ')) > 50)
UNION ALL
SELECT 'albums' AS table_name, CAST(album_id AS BIGINT) AS row_key, 'album_name' AS column_name, CAST(album_name AS VARCHAR) AS value FROM albums WHERE album_name IS NOT NULL AND (length(rtrim(album_name, ' ')) > 50)
UNION ALL
SELECT 'songs' AS table_name, CAST(song_id AS BIGINT) AS row_key, 'song_name' AS column_name, CAST(song_name AS VARCHAR) AS value FROM songs WHERE song_name IS NOT NULL AND (length(rtrim(song_name, ' ')) > 50)
UNION ALL
SELECT 'songs' AS table_name, CAST(song_id AS BIGINT) AS row_key, 'languag' AS column_name, CAST(languag AS VARCHAR) AS value FROM songs WHERE languag IS NOT NULL AND (length(rtrim(languag, ' ')) > 50)
UNION ALL
SELECT 'shows' AS table_name, CAST(show_id AS BIGINT) AS row_key, 'show_name' AS column_name, CAST(show_name AS VARCHAR) AS value FROM shows WHERE show_name IS NOT NULL AND (length(rtrim(show_name, ' ')) > 50)
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, 'first_name' AS column_name, CAST(first_name AS VARCHAR) AS value FROM employees WHERE first_name IS NOT NULL AND (length(rtrim(first_name, ' ')) > 50)
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, 'last_name' AS column_name, CAST(last_name AS VARCHAR) AS value FROM employees WHERE last_name IS NOT NULL AND (length(rtrim(last_name, ' ')) > 50)
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, 'job_title' AS column_name, CAST(job_title AS VARCHAR) AS value FROM employees WHERE job_title IS NOT NULL AND (length(rtrim(job_title, ' ')) > 50)
UNION ALL
SELECT 'songs' AS table_name, CAST(song_id AS BIGINT) AS row_key, 'lyrics' AS column_name, CAST(lyrics AS VARCHAR) AS value FROM songs WHERE lyrics IS NOT NULL AND (length(rtrim(lyrics, ' ')) > 200)
UNION ALL
SELECT 'presenters' AS table_name, CAST(presenter_id AS BIGINT) AS row_key, 'description' AS column_name, CAST(description AS VARCHAR) AS value FROM presenters WHERE description IS NOT NULL AND (length(rtrim(description, ' ')) > 200)
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, 'marital_status' AS column_name, CAST(marital_status AS VARCHAR) AS value FROM employees WHERE marital_status IS NOT NULL AND (length(rtrim(marital_status, ' ')) > 1)
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, 'gender' AS column_name, CAST(gender AS VARCHAR) AS value FROM employees WHERE gender IS NOT NULL AND (length(rtrim(gender, ' ')) > 1)
UNION ALL
SELECT 'albums' AS table_name, CAST(album_id AS BIGINT) AS row_key, 'total_duration' AS column_name, CAST(total_duration AS VARCHAR) AS value FROM albums WHERE total_duration IS NOT NULL AND (CASE WHEN regexp_full_match(total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(total_duration, 7, 2) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'songs' AS table_name, CAST(song_id AS BIGINT) AS row_key, 'duration' AS column_name, CAST(duration AS VARCHAR) AS value FROM songs WHERE duration IS NOT NULL AND (CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'shows' AS table_name, CAST(show_id AS BIGINT) AS row_key, 'start_hour' AS column_name, CAST(start_hour AS VARCHAR) AS value FROM shows WHERE start_hour IS NOT NULL AND (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'shows' AS table_name, CAST(show_id AS BIGINT) AS row_key, 'end_hour' AS column_name, CAST(end_hour AS VARCHAR) AS value FROM shows WHERE end_hour IS NOT NULL AND (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'dailysongs' AS table_name, CAST(daily_song_id AS BIGINT) AS row_key, 'start_time' AS column_name, CAST(start_time AS VARCHAR) AS value FROM dailysongs WHERE start_time IS NOT NULL AND (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) IS NULL
UNION ALL
SELECT 'dailysongs' AS table_name, CAST(daily_song_id AS BIGINT) AS row_key, 'end_time' AS column_name, CAST(end_time AS VARCHAR) AS value FROM dailysongs WHERE end_time IS NOT NULL AND (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) IS NULL
UNION ALL
SELECT 'artists' AS table_name, CAST(artist_id AS BIGINT) AS row_key, 'is_band' AS column_name, CAST(is_band AS VARCHAR) AS value FROM artists WHERE is_band IS NOT NULL AND is_band NOT IN (0, 1)
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, 'monthly_salary' AS column_name, CAST(monthly_salary AS VARCHAR) AS value FROM employees WHERE monthly_salary IS NOT NULL AND (CASE WHEN abs((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) IS NULL
