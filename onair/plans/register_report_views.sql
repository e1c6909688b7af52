SELECT 'employees_ordered_by_salary' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM employees
UNION ALL
SELECT 'artists_for_each_song', CAST(count(DISTINCT strip_accents(lower(nfc_normalize(s.song_name)))) + max(CASE WHEN s.song_name IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM songs s JOIN artist_song c ON s.song_id = c.song_id JOIN artists a ON c.artist_id = a.artist_id
UNION ALL
SELECT 'genres_for_each_song', CAST(count(DISTINCT strip_accents(lower(nfc_normalize(song_name)))) + max(CASE WHEN song_name IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM songs
UNION ALL
SELECT 'presenter_for_each_show_and_day', CAST(count(*) AS BIGINT)
FROM show_presenter sp JOIN shows s ON sp.show_id = s.show_id
     JOIN presenters p ON sp.presenter_id = p.presenter_id JOIN employees e ON p.presenter_id = e.employee_id
