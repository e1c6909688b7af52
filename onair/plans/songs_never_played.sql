SELECT song_id, song_name, album_id FROM songs s
WHERE NOT EXISTS (SELECT 1 FROM dailysongs d WHERE d.song_id = s.song_id)
