SELECT CAST(row_number() OVER (ORDER BY received_at, daily_song_id, num_of_listeners NULLS FIRST) AS BIGINT) AS new_id,
       daily_song_id, received_at
FROM dailysongs
