SELECT artist_id, upper(replace(artist_name, 'ß', 'SS')) AS artist_name, country, is_band, favorit_artist FROM artists
