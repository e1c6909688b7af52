SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'song_id' AS column_name, 'not_null' AS rule FROM genre_song WHERE song_id IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'genre_id' AS column_name, 'not_null' AS rule FROM genre_song WHERE genre_id IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'composite_key' AS rule FROM genre_song WHERE (song_id, genre_id) IN (SELECT (song_id, genre_id) FROM genre_song GROUP BY song_id, genre_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'song_id' AS column_name, 'foreign_key' AS rule FROM genre_song WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(genre_id AS BIGINT) AS row_key2, 'genre_id' AS column_name, 'foreign_key' AS rule FROM genre_song WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genres WHERE genre_id IS NOT NULL)
