WITH j AS (
    SELECT s.song_name, a.artist_name
    FROM songs s JOIN artist_song c ON s.song_id = c.song_id JOIN artists a ON c.artist_id = a.artist_id)
SELECT min(song_name) AS song_name,
       CASE WHEN count(artist_name) > 0
            THEN array_to_string(list_sort(list(artist_name) FILTER (WHERE artist_name IS NOT NULL)), ', ') END AS artists
FROM j GROUP BY strip_accents(lower(nfc_normalize(song_name)))
