SELECT a.artist_id, a.favorit_artist FROM artists a
WHERE a.favorit_artist IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists b WHERE b.artist_id = a.favorit_artist)
