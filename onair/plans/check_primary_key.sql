SELECT 'artists' AS table_name, artist_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'genres' AS table_name, genre_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM genres GROUP BY genre_id HAVING count(*) > 1
UNION ALL
SELECT 'albums' AS table_name, album_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM albums GROUP BY album_id HAVING count(*) > 1
UNION ALL
SELECT 'songs' AS table_name, song_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM songs GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, employee_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM employees GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'presenters' AS table_name, presenter_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM presenters GROUP BY presenter_id HAVING count(*) > 1
UNION ALL
SELECT 'shows' AS table_name, show_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM shows GROUP BY show_id HAVING count(*) > 1
UNION ALL
SELECT 'show_presenter' AS table_name, show_presenter_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM show_presenter GROUP BY show_presenter_id HAVING count(*) > 1
UNION ALL
SELECT 'dailysongs' AS table_name, daily_song_id AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM dailysongs GROUP BY daily_song_id HAVING count(*) > 1
