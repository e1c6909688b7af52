WITH o AS (SELECT *, row_number() OVER (PARTITION BY daily_song_id ORDER BY received_at, num_of_listeners NULLS FIRST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS up,
                  row_number() OVER (PARTITION BY daily_song_id ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS down
           FROM dailysongs),
g AS (SELECT daily_song_id, count(DISTINCT num_of_listeners) + max(CASE WHEN num_of_listeners IS NULL THEN 1 ELSE 0 END) AS vals,
             max(CASE WHEN up = 1 THEN num_of_listeners END) AS first_listeners,
             max(CASE WHEN down = 1 THEN num_of_listeners END) AS final_listeners,
             CAST(count(*) AS BIGINT) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
      FROM o GROUP BY daily_song_id)
SELECT daily_song_id, first_listeners, final_listeners, deliveries, first_received, last_received FROM g WHERE vals > 1
