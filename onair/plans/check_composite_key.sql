SELECT 'artist_song' AS table_name, song_id, artist_id AS other_id, CAST(count(*) AS BIGINT) AS occurrences FROM artist_song GROUP BY song_id, artist_id HAVING count(*) > 1
UNION ALL
SELECT 'genre_song' AS table_name, song_id, genre_id AS other_id, CAST(count(*) AS BIGINT) AS occurrences FROM genre_song GROUP BY song_id, genre_id HAVING count(*) > 1
