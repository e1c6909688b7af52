SELECT album_id, album_name, release_date, artist_id, (CASE WHEN regexp_full_match(total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(total_duration, 7, 2) AS INTEGER) END) AS total_duration, num_of_songs
FROM albums
