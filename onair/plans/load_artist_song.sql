SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'song_id' AS column_name, 'not_null' AS rule FROM artist_song WHERE song_id IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'artist_id' AS column_name, 'not_null' AS rule FROM artist_song WHERE artist_id IS NULL
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'composite_key' AS rule FROM artist_song WHERE (song_id, artist_id) IN (SELECT (song_id, artist_id) FROM artist_song GROUP BY song_id, artist_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'song_id' AS column_name, 'foreign_key' AS rule FROM artist_song WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
UNION ALL
SELECT CAST(song_id AS BIGINT) AS row_key, CAST(artist_id AS BIGINT) AS row_key2, 'artist_id' AS column_name, 'foreign_key' AS rule FROM artist_song WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
