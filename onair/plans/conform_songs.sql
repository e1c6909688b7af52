SELECT song_id, song_name, (CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) AS duration, album_id, release_date, lyrics, languag FROM songs
