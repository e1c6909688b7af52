WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
credits AS (SELECT DISTINCT song_id, artist_id FROM artist_song),
per AS (SELECT c.artist_id, count(*) AS plays FROM kept k JOIN credits c ON k.song_id = c.song_id GROUP BY c.artist_id),
country AS (SELECT artist_id, min(country) AS country FROM artists GROUP BY artist_id),
rows AS (SELECT p.artist_id, p.plays, c.country, strip_accents(lower(nfc_normalize(c.country))) AS g FROM per p JOIN country c ON p.artist_id = c.artist_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY plays DESC, artist_id) AS rank,
                  min(country) OVER (PARTITION BY g) AS shown FROM rows)
SELECT shown AS country, CAST(rank AS INTEGER) AS rank, artist_id, CAST(plays AS BIGINT) AS plays FROM ranked WHERE rank <= 3
