SELECT artist_id, upper(replace(artist_name, 'ß', 'SS')) AS artist_name, country,
       CASE is_band WHEN 1 THEN true WHEN 0 THEN false END AS is_band, favorit_artist
FROM artists
