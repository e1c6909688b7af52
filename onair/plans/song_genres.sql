WITH j AS (
    SELECT s.song_name, g.genre_name
    FROM songs s LEFT JOIN genre_song t ON s.song_id = t.song_id LEFT JOIN genres g ON t.genre_id = g.genre_id)
SELECT min(song_name) AS song_name,
       CASE WHEN count(genre_name) > 0
            THEN array_to_string(list_sort(list(genre_name) FILTER (WHERE genre_name IS NOT NULL)), ', ') END AS genres
FROM j GROUP BY strip_accents(lower(nfc_normalize(song_name)))
