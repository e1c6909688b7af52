SELECT 'albums' AS table_name, 'artist_id' AS column_name, CAST(x.album_id AS BIGINT) AS row_key, CAST(x.artist_id AS BIGINT) AS missing_key FROM albums x WHERE x.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists y WHERE y.artist_id = x.artist_id)
UNION ALL
SELECT 'songs' AS table_name, 'album_id' AS column_name, CAST(x.song_id AS BIGINT) AS row_key, CAST(x.album_id AS BIGINT) AS missing_key FROM songs x WHERE x.album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM albums y WHERE y.album_id = x.album_id)
UNION ALL
SELECT 'artist_song' AS table_name, 'song_id' AS column_name, CAST(x.song_id AS BIGINT) AS row_key, CAST(x.song_id AS BIGINT) AS missing_key FROM artist_song x WHERE x.song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songs y WHERE y.song_id = x.song_id)
UNION ALL
SELECT 'artist_song' AS table_name, 'artist_id' AS column_name, CAST(x.song_id AS BIGINT) AS row_key, CAST(x.artist_id AS BIGINT) AS missing_key FROM artist_song x WHERE x.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists y WHERE y.artist_id = x.artist_id)
UNION ALL
SELECT 'genre_song' AS table_name, 'song_id' AS column_name, CAST(x.song_id AS BIGINT) AS row_key, CAST(x.song_id AS BIGINT) AS missing_key FROM genre_song x WHERE x.song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songs y WHERE y.song_id = x.song_id)
UNION ALL
SELECT 'genre_song' AS table_name, 'genre_id' AS column_name, CAST(x.song_id AS BIGINT) AS row_key, CAST(x.genre_id AS BIGINT) AS missing_key FROM genre_song x WHERE x.genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genres y WHERE y.genre_id = x.genre_id)
UNION ALL
SELECT 'presenters' AS table_name, 'presenter_id' AS column_name, CAST(x.presenter_id AS BIGINT) AS row_key, CAST(x.presenter_id AS BIGINT) AS missing_key FROM presenters x WHERE x.presenter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees y WHERE y.employee_id = x.presenter_id)
UNION ALL
SELECT 'show_presenter' AS table_name, 'show_id' AS column_name, CAST(x.show_presenter_id AS BIGINT) AS row_key, CAST(x.show_id AS BIGINT) AS missing_key FROM show_presenter x WHERE x.show_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shows y WHERE y.show_id = x.show_id)
UNION ALL
SELECT 'show_presenter' AS table_name, 'presenter_id' AS column_name, CAST(x.show_presenter_id AS BIGINT) AS row_key, CAST(x.presenter_id AS BIGINT) AS missing_key FROM show_presenter x WHERE x.presenter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM presenters y WHERE y.presenter_id = x.presenter_id)
UNION ALL
SELECT 'dailysongs' AS table_name, 'song_id' AS column_name, CAST(x.daily_song_id AS BIGINT) AS row_key, CAST(x.song_id AS BIGINT) AS missing_key FROM dailysongs x WHERE x.song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songs y WHERE y.song_id = x.song_id)
UNION ALL
SELECT 'dailysongs' AS table_name, 'show_id' AS column_name, CAST(x.daily_song_id AS BIGINT) AS row_key, CAST(x.show_id AS BIGINT) AS missing_key FROM dailysongs x WHERE x.show_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shows y WHERE y.show_id = x.show_id)
