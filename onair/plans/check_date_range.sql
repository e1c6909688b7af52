SELECT 'albums' AS table_name, album_id AS row_key, release_date FROM albums WHERE release_date IS NOT NULL AND NOT (release_date > DATE '1950-01-01' AND release_date < DATE '2023-08-10')
UNION ALL
SELECT 'songs' AS table_name, song_id AS row_key, release_date FROM songs WHERE release_date IS NOT NULL AND NOT (release_date > DATE '1950-01-01' AND release_date < DATE '2023-08-10')
