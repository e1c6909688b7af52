WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
p AS (SELECT song_id, CAST(coalesce(sum(num_of_listeners), 0) AS BIGINT) AS listeners FROM kept
      WHERE song_id IS NOT NULL GROUP BY song_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY listeners DESC, song_id) AS INTEGER) AS rank, song_id, listeners FROM p)
SELECT r.rank, r.song_id, s.song_name, r.listeners FROM r LEFT JOIN songs s ON r.song_id = s.song_id
WHERE r.rank <= 10 ORDER BY r.rank
