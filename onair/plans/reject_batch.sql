SELECT table_name, rule, CAST(count(*) AS BIGINT) AS violations FROM (SELECT 'artists' AS table_name, rule FROM (SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_name' AS column_name, 'not_null' AS rule FROM artists WHERE artist_name IS NULL
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_name' AS column_name, 'type_fit' AS rule FROM artists WHERE (length(rtrim(upper(replace(artist_name, 'ß', 'SS')), ' ')) > 50)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'country' AS column_name, 'type_fit' AS rule FROM artists WHERE (length(rtrim(country, ' ')) > 50)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'is_band' AS column_name, 'type_fit' AS rule FROM artists WHERE is_band NOT IN (0, 1)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_id' AS column_name, 'primary_key' AS rule FROM artists WHERE artist_id IN (SELECT artist_id FROM artists GROUP BY artist_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_name' AS column_name, 'unique' AS rule FROM artists WHERE strip_accents(lower(nfc_normalize(upper(replace(artist_name, 'ß', 'SS'))))) IN (SELECT strip_accents(lower(nfc_normalize(upper(replace(artist_name, 'ß', 'SS'))))) FROM artists WHERE artist_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'favorit_artist' AS column_name, 'foreign_key' AS rule FROM artists WHERE favorit_artist IS NOT NULL AND favorit_artist NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL))
UNION ALL
SELECT 'genres' AS table_name, rule FROM (SELECT CAST(genre_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'genre_name' AS column_name, 'not_null' AS rule FROM genres WHERE genre_name IS NULL
UNION ALL
SELECT CAST(genre_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'genre_name' AS column_name, 'type_fit' AS rule FROM genres WHERE (length(rtrim(genre_name, ' ')) > 50)
UNION ALL
SELECT CAST(genre_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'genre_id' AS column_name, 'primary_key' AS rule FROM genres WHERE genre_id IN (SELECT genre_id FROM genres GROUP BY genre_id HAVING count(*) > 1))
UNION ALL
SELECT 'employees' AS table_name, rule FROM (SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'first_name' AS column_name, 'not_null' AS rule FROM employees WHERE first_name IS NULL
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'first_name' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(first_name, ' ')) > 50)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'last_name' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(last_name, ' ')) > 50)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'job_title' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(job_title, ' ')) > 50)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'marital_status' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(marital_status, ' ')) > 1)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'gender' AS column_name, 'type_fit' AS rule FROM employees WHERE (length(rtrim(gender, ' ')) > 1)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'monthly_salary' AS column_name, 'type_fit' AS rule FROM employees WHERE monthly_salary IS NOT NULL AND (CASE WHEN abs((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) IS NULL
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'employee_id' AS column_name, 'primary_key' AS rule FROM employees WHERE employee_id IN (SELECT employee_id FROM employees GROUP BY employee_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'marital_status' AS column_name, 'allowed_values' AS rule FROM employees WHERE strip_accents(lower(nfc_normalize(marital_status))) NOT IN ('s', 'm')
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'gender' AS column_name, 'allowed_values' AS rule FROM employees WHERE strip_accents(lower(nfc_normalize(gender))) NOT IN ('f', 'm')
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'monthly_salary' AS column_name, 'numeric_range' AS rule FROM employees WHERE (CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) <= 0
UNION ALL
SELECT CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'hire_date' AS rule FROM employees WHERE birth_date >= hiredate)
UNION ALL
SELECT 'shows' AS table_name, rule FROM (SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_name' AS column_name, 'not_null' AS rule FROM shows WHERE show_name IS NULL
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
SELECT CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'show_hours' AS rule FROM shows WHERE (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) >= (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END))
UNION ALL
SELECT 'albums' AS table_name, rule FROM (SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'album_name' AS column_name, 'not_null' AS rule FROM albums WHERE album_name IS NULL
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
SELECT CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'num_of_songs' AS column_name, 'numeric_range' AS rule FROM albums WHERE NOT (num_of_songs BETWEEN 2 AND 20))
UNION ALL
SELECT 'presenters' AS table_name, rule FROM (SELECT CAST(presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'description' AS column_name, 'type_fit' AS rule FROM presenters WHERE (length(rtrim(description, ' ')) > 200)
UNION ALL
SELECT CAST(presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name, 'primary_key' AS rule FROM presenters WHERE presenter_id IN (SELECT presenter_id FROM presenters GROUP BY presenter_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name, 'foreign_key' AS rule FROM presenters WHERE presenter_id IS NOT NULL AND presenter_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
UNION ALL
SELECT 'songs' AS table_name, rule FROM (SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'song_name' AS column_name, 'not_null' AS rule FROM songs WHERE song_name IS NULL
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
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'duration' AS column_name, 'time_range' AS rule FROM songs WHERE NOT ((CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) > 60 AND (CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) < 600))
UNION ALL
SELECT 'show_presenter' AS table_name, rule FROM (SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name, 'not_null' AS rule FROM show_presenter WHERE show_id IS NULL
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name, 'not_null' AS rule FROM show_presenter WHERE presenter_id IS NULL
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_presenter_id' AS column_name, 'primary_key' AS rule FROM show_presenter WHERE show_presenter_id IN (SELECT show_presenter_id FROM show_presenter GROUP BY show_presenter_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name, 'foreign_key' AS rule FROM show_presenter WHERE show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name, 'foreign_key' AS rule FROM show_presenter WHERE presenter_id IS NOT NULL AND presenter_id NOT IN (SELECT presenter_id FROM presenters WHERE presenter_id IS NOT NULL)
UNION ALL
SELECT CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'week_day' AS column_name, 'numeric_range' AS rule FROM show_presenter WHERE NOT (week_day BETWEEN 1 AND 7))
UNION ALL
SELECT 'artist_song' AS table_name, rule FROM (SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'song_id' AS column_name, 'not_null' AS rule FROM artist_song WHERE song_id IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'artist_id' AS column_name, 'not_null' AS rule FROM artist_song WHERE artist_id IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'composite_key' AS rule FROM artist_song WHERE (song_id, artist_id) IN (SELECT (song_id, artist_id) FROM artist_song GROUP BY song_id, artist_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'song_id' AS column_name, 'foreign_key' AS rule FROM artist_song WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'artist_id' AS column_name, 'foreign_key' AS rule FROM artist_song WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL))
UNION ALL
SELECT 'genre_song' AS table_name, rule FROM (SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'song_id' AS column_name, 'not_null' AS rule FROM genre_song WHERE song_id IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'genre_id' AS column_name, 'not_null' AS rule FROM genre_song WHERE genre_id IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'composite_key' AS rule FROM genre_song WHERE (song_id, genre_id) IN (SELECT (song_id, genre_id) FROM genre_song GROUP BY song_id, genre_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'song_id' AS column_name, 'foreign_key' AS rule FROM genre_song WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'genre_id' AS column_name, 'foreign_key' AS rule FROM genre_song WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genres WHERE genre_id IS NOT NULL))
UNION ALL
SELECT 'dailysongs' AS table_name, rule FROM (SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'start_time' AS column_name, 'type_fit' AS rule FROM dailysongs WHERE start_time IS NOT NULL AND (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) IS NULL
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'end_time' AS column_name, 'type_fit' AS rule FROM dailysongs WHERE end_time IS NOT NULL AND (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) IS NULL
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'daily_song_id' AS column_name, 'primary_key' AS rule FROM dailysongs WHERE daily_song_id IN (SELECT daily_song_id FROM dailysongs GROUP BY daily_song_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'song_id' AS column_name, 'foreign_key' AS rule FROM dailysongs WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name, 'foreign_key' AS rule FROM dailysongs WHERE show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'num_of_listeners' AS column_name, 'numeric_range' AS rule FROM dailysongs WHERE num_of_listeners <= 0
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'play_interval' AS rule FROM dailysongs WHERE (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) >= (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END))) GROUP BY table_name, rule
