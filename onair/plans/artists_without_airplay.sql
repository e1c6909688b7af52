WITH aired AS (SELECT DISTINCT c.artist_id FROM artist_song c WHERE c.song_id IN (SELECT song_id FROM dailysongs WHERE song_id IS NOT NULL)),
names AS (SELECT artist_id, min(artist_name) AS artist_name FROM artists GROUP BY artist_id),
credited AS (SELECT artist_id, count(DISTINCT song_id) AS n FROM artist_song GROUP BY artist_id)
SELECT n.artist_id, n.artist_name, CAST(coalesce(c.n, 0) AS BIGINT) AS credited_songs
FROM names n LEFT JOIN credited c ON n.artist_id = c.artist_id
WHERE n.artist_id NOT IN (SELECT artist_id FROM aired)
