WITH r AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS s, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS e FROM dailysongs),
ok AS (SELECT * FROM r
       WHERE (start_time IS NULL OR s IS NOT NULL) AND (end_time IS NULL OR e IS NOT NULL)
         AND (song_id IS NULL OR song_id IN (SELECT song_id FROM songs))
         AND (show_id IS NULL OR show_id IN (SELECT show_id FROM shows))
         AND (num_of_listeners IS NULL OR num_of_listeners > 0)
         AND NOT coalesce(s >= e, false)),
f AS (SELECT *, row_number() OVER (PARTITION BY daily_song_id ORDER BY received_at, num_of_listeners NULLS FIRST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn FROM ok)
SELECT daily_song_id, song_id, s AS start_time, e AS end_time, show_id, num_of_listeners FROM f WHERE rn = 1
