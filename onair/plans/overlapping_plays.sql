WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
p AS (SELECT show_id, daily_song_id, epoch(start_ts) AS s, epoch(end_ts) AS e FROM k
      WHERE show_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts < end_ts)
SELECT a.show_id, a.daily_song_id AS first_id, b.daily_song_id AS second_id,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) AS BIGINT) AS overlap_seconds
FROM p a JOIN p b ON a.show_id = b.show_id AND a.daily_song_id < b.daily_song_id AND a.s < b.e AND b.s < a.e
