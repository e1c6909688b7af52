WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
known AS (SELECT song_id FROM kept WHERE song_id IS NOT NULL),
tags AS (SELECT DISTINCT song_id, genre_id FROM genre_song WHERE genre_id IS NOT NULL),
per AS (SELECT t.genre_id, count(*) AS plays FROM known k JOIN tags t ON k.song_id = t.song_id GROUP BY t.genre_id),
total AS (SELECT count(*) AS n FROM known)
SELECT g.genre_id, g.genre_name, CAST(coalesce(per.plays, 0) AS BIGINT) AS plays,
       CASE WHEN total.n > 0 THEN coalesce(per.plays, 0) / total.n ELSE 0.0 END AS share
FROM genres g LEFT JOIN per ON g.genre_id = per.genre_id, total
