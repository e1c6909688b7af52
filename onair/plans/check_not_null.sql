SELECT 'artists' AS table_name, CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_id' AS column_name FROM artists WHERE artist_id IS NULL
UNION ALL
SELECT 'artists' AS table_name, CAST(artist_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'artist_name' AS column_name FROM artists WHERE artist_name IS NULL
UNION ALL
SELECT 'genres' AS table_name, CAST(genre_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'genre_id' AS column_name FROM genres WHERE genre_id IS NULL
UNION ALL
SELECT 'genres' AS table_name, CAST(genre_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'genre_name' AS column_name FROM genres WHERE genre_name IS NULL
UNION ALL
SELECT 'albums' AS table_name, CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'album_id' AS column_name FROM albums WHERE album_id IS NULL
UNION ALL
SELECT 'albums' AS table_name, CAST(album_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'album_name' AS column_name FROM albums WHERE album_name IS NULL
UNION ALL
SELECT 'songs' AS table_name, CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'song_id' AS column_name FROM songs WHERE song_id IS NULL
UNION ALL
SELECT 'songs' AS table_name, CAST(song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'song_name' AS column_name FROM songs WHERE song_name IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'employee_id' AS column_name FROM employees WHERE employee_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'first_name' AS column_name FROM employees WHERE first_name IS NULL
UNION ALL
SELECT 'shows' AS table_name, CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name FROM shows WHERE show_id IS NULL
UNION ALL
SELECT 'shows' AS table_name, CAST(show_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_name' AS column_name FROM shows WHERE show_name IS NULL
UNION ALL
SELECT 'artist_song' AS table_name, CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'song_id' AS column_name FROM artist_song WHERE song_id IS NULL
UNION ALL
SELECT 'artist_song' AS table_name, CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'artist_id' AS column_name FROM artist_song WHERE artist_id IS NULL
UNION ALL
SELECT 'genre_song' AS table_name, CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'song_id' AS column_name FROM genre_song WHERE song_id IS NULL
UNION ALL
SELECT 'genre_song' AS table_name, CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'genre_id' AS column_name FROM genre_song WHERE genre_id IS NULL
UNION ALL
SELECT 'show_presenter' AS table_name, CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_presenter_id' AS column_name FROM show_presenter WHERE show_presenter_id IS NULL
UNION ALL
SELECT 'show_presenter' AS table_name, CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name FROM show_presenter WHERE show_id IS NULL
UNION ALL
SELECT 'show_presenter' AS table_name, CAST(show_presenter_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'presenter_id' AS column_name FROM show_presenter WHERE presenter_id IS NULL
